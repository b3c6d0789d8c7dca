-- The trips whose time is estimated, each with the mean time of all earlier trips as a baseline.
WITH trips AS (FROM gold_rides WHERE booking_status = 'Completed' AND avg_ctat > 0 AND isfinite(avg_ctat))
SELECT
    booking_id,
    avg_ctat AS trip_minutes,
    (SELECT avg(avg_ctat) FROM trips WHERE date_key < 20240901) AS baseline_minutes
FROM trips
WHERE date_key >= 20240901
