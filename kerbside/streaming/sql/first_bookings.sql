-- The cleaned first message of each booking.
WITH records AS $text_messages
SELECT * EXCLUDE (log_partition, log_offset, log_time)
FROM $cleaned_records
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY log_time, log_partition, log_offset) = 1
