-- Each message exactly once, with its position.
SELECT * EXCLUDE (log_time) FROM $text_messages
