-- Dated rides by weekday, time of day and vehicle type.
SELECT
    day_of_week,
    day_name,
    time_of_day,
    vehicle_type,
    count(*) AS rides,
    count(*) FILTER (booking_status = 'Completed') / count(*) AS completed_share,
    avg(avg_vtat) AS avg_wait,
    avg(avg_ctat) AS avg_trip,
    avg(fare_per_distance) AS avg_fare_per_distance
FROM $dated_facts
WHERE date IS NOT NULL
GROUP BY ALL
