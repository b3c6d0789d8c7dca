-- First messages of completed rides above four times the stored rides' lower median.
WITH medians AS (
    SELECT vehicle_type, time_of_day, list_sort(list(fare_per_distance))[(count(*) + 1) // 2] AS median_fare
    FROM gold_rides
    WHERE fare_per_distance > 0
    GROUP BY ALL
),
arrivals AS (
    SELECT
        booking_id,
        log_time,
        vehicle_type,
        CASE
            WHEN NOT regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'Night'
            WHEN time < '12' THEN 'Morning'
            WHEN time < '16' THEN 'Afternoon'
            WHEN time < '20' THEN 'Evening'
            ELSE 'Night'
        END AS time_of_day,
        booking_value / ride_distance AS fare_per_distance
    FROM $first_messages
    WHERE booking_status = 'Completed' AND ride_distance > 0
)
SELECT arrivals.*, median_fare, fare_per_distance / median_fare AS times_median
FROM arrivals
JOIN medians
    ON medians.vehicle_type IS NOT DISTINCT FROM arrivals.vehicle_type AND medians.time_of_day = arrivals.time_of_day
WHERE fare_per_distance > 4 * median_fare
