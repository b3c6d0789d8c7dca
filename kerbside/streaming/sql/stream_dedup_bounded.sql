-- Messages that follow more than ten minutes of silence on their booking.
SELECT log_partition, log_offset, log_time, booking_id
FROM $text_messages
WHERE booking_id IS NOT NULL
WINDOW arrivals AS (PARTITION BY booking_id ORDER BY log_time, log_partition, log_offset)
QUALIFY coalesce(lag(log_time) OVER arrivals + INTERVAL 10 MINUTE < log_time, true)
