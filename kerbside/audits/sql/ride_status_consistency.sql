-- One row per booking and broken rule.
WITH rides AS (
    SELECT
        *,
        booking_status = 'Completed' AS completed,
        if(cancelled_rides_by_customer = '1', 1, 0) + if(cancelled_rides_by_driver = '1', 1, 0)
            + if(incomplete_rides = '1', 1, 0) AS flags
    FROM silver_rides
),
findings AS (
    SELECT *, 'completed_but_flagged' AS rule_name FROM rides WHERE completed AND flags > 0
    UNION ALL SELECT *, 'several_flags' FROM rides WHERE flags > 1
    UNION ALL SELECT *, 'completed_without_fare' FROM rides WHERE completed AND booking_value IS NULL
    UNION ALL SELECT *, 'completed_without_distance' FROM rides WHERE completed AND (ride_distance > 0) IS NOT TRUE
    UNION ALL SELECT *, 'rating_out_of_range' FROM rides
    WHERE driver_ratings NOT BETWEEN 1 AND 5 OR customer_rating NOT BETWEEN 1 AND 5
)
SELECT booking_id, rule_name, booking_status, date FROM findings
