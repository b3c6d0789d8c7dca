-- Rides above four times their group's lower median.
WITH priced AS (
    SELECT
        booking_id,
        vehicle_type,
        time_of_day,
        fare_per_distance,
        row_number() OVER (peers ORDER BY fare_per_distance) = (count(*) OVER peers + 1) // 2 AS is_median
    FROM gold_rides
    WHERE fare_per_distance > 0
    WINDOW peers AS (PARTITION BY vehicle_type, time_of_day)
)
SELECT
    * EXCLUDE (is_median),
    max(fare_per_distance) FILTER (is_median) OVER (PARTITION BY vehicle_type, time_of_day) AS median_fare,
    fare_per_distance / median_fare AS times_median
FROM priced
QUALIFY fare_per_distance > 4 * median_fare
