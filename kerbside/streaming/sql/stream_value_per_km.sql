-- Value over distance of completed rides per five minutes of arrival.
SELECT
    time_bucket(INTERVAL 5 MINUTE, log_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS completed_rides,
    sum(booking_value) AS sum_value,
    sum(ride_distance) AS sum_distance,
    CASE WHEN sum_distance <> 0 THEN sum_value / sum_distance ELSE 0 END AS value_per_km
FROM $first_messages
WHERE booking_status = 'Completed'
GROUP BY window_start
