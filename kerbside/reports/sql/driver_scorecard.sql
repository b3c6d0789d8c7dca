-- One row per driver id with a ride.
WITH scores AS (
    SELECT
        driver_id,
        (SELECT min(d.vehicle_type) FROM gold_drivers AS d WHERE d.driver_id = f.driver_id) AS vehicle_type,
        count(*) AS rides,
        count(*) FILTER (booking_status = 'Completed') AS completed,
        count(*) FILTER (cancelled_rides_by_driver = '1') AS cancelled,
        100 * cancelled / rides AS cancel_percent,
        coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS revenue,
        avg(driver_ratings) AS avg_rating
    FROM gold_rides AS f
    WHERE driver_id IS NOT NULL
    GROUP BY driver_id
)
SELECT *, rank() OVER (PARTITION BY vehicle_type ORDER BY completed DESC) AS fleet_rank FROM scores
