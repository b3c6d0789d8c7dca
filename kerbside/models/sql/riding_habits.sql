-- The figures that customers are segmented by.
SELECT customer_id, count(*) AS rides, avg(booking_value) AS avg_value, avg(ride_distance) AS avg_distance
FROM gold_rides
WHERE booking_status = 'Completed' AND customer_id IS NOT NULL AND booking_value + ride_distance IS NOT NULL
GROUP BY ALL
