-- The summary built from scratch over the facts and the silver bookings that they lack.
WITH bookings AS (
    SELECT date_key, vehicle_type, booking_status, booking_value, false AS is_new FROM gold_rides
    UNION ALL
    SELECT date_key, vehicle_type, booking_status, booking_value, true
    FROM $facts_by_name
    WHERE booking_id NOT IN (SELECT booking_id FROM gold_rides)
)
SELECT
    date_key,
    vehicle_type,
    count(*) AS rides,
    count(*) FILTER (is_new) AS new_rides,
    count(*) FILTER (booking_status = 'Completed') AS completed,
    coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS revenue
FROM bookings
GROUP BY ALL
