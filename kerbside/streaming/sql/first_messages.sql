-- The first typed message of each booking id, null included.
SELECT * FROM $decode_typed_messages
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY log_time, log_partition, log_offset) = 1
