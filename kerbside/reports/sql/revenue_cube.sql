-- Completed rides by every subset of three attributes.
SELECT
    grouping(quarter, vehicle_type, time_of_day)::INTEGER AS rolled_up,
    quarter,
    vehicle_type,
    time_of_day,
    count(*) AS rides,
    count(DISTINCT customer_id) AS customers,
    sum(booking_value) AS revenue,
    sum(ride_distance) AS distance
FROM $dated_facts
WHERE booking_status = 'Completed'
GROUP BY CUBE (quarter, vehicle_type, time_of_day)
HAVING count(*) > 0
