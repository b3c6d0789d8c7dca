-- Typed messages with an id and no negative fare or distance.
SELECT * EXCLUDE (log_time)
FROM $decode_typed_messages
WHERE booking_id IS NOT NULL AND coalesce(booking_value, 0) >= 0 AND coalesce(ride_distance, 0) >= 0
