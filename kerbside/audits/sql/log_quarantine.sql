-- Messages without a booking id, with the first reason that applies.
SELECT
    log_partition,
    log_offset,
    log_time,
    CASE
        WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'no_payload'
        WHEN NOT json_valid(payload) THEN 'malformed'
        WHEN doc IS NULL THEN 'not_object'
        ELSE 'no_booking_id'
    END AS reason,
    payload
FROM $log_objects
WHERE (doc ->> 'Booking_ID') IS NULL
