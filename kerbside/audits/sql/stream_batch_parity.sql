-- The typed and the cleaned text reading of each measure, side by side.
WITH cells AS (
    SELECT
        doc,
        unnest(['Avg_VTAT', 'Avg_CTAT', 'Booking_Value', 'Ride_Distance', 'Driver_Ratings', 'Customer_Rating']) AS field
    FROM $log_objects
),
readings AS (
    SELECT
        lower(field) AS column_name,
        TRY_CAST((doc -> field)::VARCHAR AS DOUBLE) AS stream,
        TRY_CAST(regexp_extract(trim(doc ->> field, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS batch
    FROM cells
)
SELECT
    column_name,
    count(*) FILTER (stream IS NOT NULL AND batch IS NOT NULL) AS in_both,
    count(stream) - in_both AS stream_only,
    count(batch) - in_both AS batch_only,
    count(*) FILTER (stream IS NULL AND batch IS NULL) AS in_neither,
    coalesce(sum(stream), 0) AS stream_sum,
    coalesce(sum(batch), 0) AS batch_sum
FROM readings
GROUP BY column_name
