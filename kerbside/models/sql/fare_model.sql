-- A least-squares line per vehicle type, and its error on the later rides.
WITH rides AS (
    SELECT vehicle_type, booking_value, ride_distance, date_key >= 20240901 AS is_test
    FROM gold_rides
    WHERE booking_status = 'Completed' AND ride_distance > 0
        AND date_key IS NOT NULL AND vehicle_type IS NOT NULL AND booking_value IS NOT NULL
),
lines AS (
    SELECT
        vehicle_type,
        count(*) AS train_rides,
        regr_intercept(booking_value, ride_distance) AS base_fare,
        regr_slope(booking_value, ride_distance) AS per_km
    FROM rides
    WHERE NOT is_test
    GROUP BY vehicle_type
    HAVING count(*) >= 10 AND count(DISTINCT ride_distance) >= 2
)
SELECT
    vehicle_type,
    train_rides,
    count(*) FILTER (is_test) AS test_rides,
    base_fare,
    per_km,
    sqrt(avg((booking_value - base_fare - per_km * ride_distance) ** 2) FILTER (is_test)) AS test_rmse
FROM lines
JOIN rides USING (vehicle_type)
GROUP BY vehicle_type, train_rides, base_fare, per_km
