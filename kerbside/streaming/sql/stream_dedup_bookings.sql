-- Each booking once.
SELECT log_partition, log_offset, log_time, booking_id, booking_status, customer_id, booking_value, ride_distance
FROM $first_messages
