-- Each month's ten routes with the most completed rides.
SELECT
    month,
    (row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, pickup_location_key, drop_location_key))::INTEGER
        AS route_rank,
    pickup_location_key,
    drop_location_key,
    (SELECT min(location) FROM gold_locations WHERE location_key = pickup_location_key) AS pickup_location,
    (SELECT min(location) FROM gold_locations WHERE location_key = drop_location_key) AS drop_location,
    count(*) AS rides,
    sum(booking_value) AS revenue,
    avg(avg_ctat) AS avg_trip
FROM $dated_facts
WHERE booking_status = 'Completed'
    AND date IS NOT NULL AND pickup_location_key IS NOT NULL AND drop_location_key IS NOT NULL
GROUP BY month, pickup_location_key, drop_location_key
QUALIFY route_rank <= 10
