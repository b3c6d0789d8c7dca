-- Each booking's latest message, and the stored bookings that the log lacks.
WITH records AS $text_messages,
latest AS (
    SELECT * EXCLUDE (log_partition, log_offset, log_time) FROM $cleaned_records
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY log_time DESC, log_partition DESC, log_offset DESC
    ) = 1
),
same AS (FROM latest INTERSECT FROM silver_rides)
SELECT
    *,
    CASE
        WHEN booking_id IN (SELECT booking_id FROM same) THEN 'unchanged'
        WHEN booking_id IN (SELECT booking_id FROM silver_rides) THEN 'updated'
        ELSE 'inserted'
    END AS merge_action
FROM latest
UNION ALL
SELECT *, 'unchanged' FROM silver_rides WHERE booking_id NOT IN (SELECT booking_id FROM latest)
