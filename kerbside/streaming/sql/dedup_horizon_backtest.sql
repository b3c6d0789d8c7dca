-- For each horizon, the repeats that follow a longer silence on their booking.
WITH silences AS (
    SELECT date_diff('microsecond', lag(log_time) OVER (PARTITION BY booking_id ORDER BY log_time), log_time) AS silence
    FROM $text_messages
    WHERE booking_id IS NOT NULL
)
SELECT
    horizon AS forget_after_seconds,
    (SELECT count(*) FROM silences WHERE silence IS NULL) AS bookings,
    (SELECT count(silence) FROM silences) AS repeats,
    (SELECT count(*) FROM silences WHERE silence > horizon::BIGINT * 1000000) AS repeats_let_through
FROM (VALUES (60), (600), (3600), (21600), (86400)) AS trials(horizon)
