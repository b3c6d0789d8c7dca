-- The weighted edges of the location graph.
SELECT pickup_location_key, drop_location_key, count(*) AS rides
FROM gold_rides
WHERE booking_status = 'Completed' AND pickup_location_key IS NOT NULL AND drop_location_key IS NOT NULL
GROUP BY ALL
