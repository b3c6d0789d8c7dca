-- One row of text per message.
SELECT * EXCLUDE (log_partition, log_offset, log_time) FROM $text_messages
