-- Every day of the calendar with the figures of its rides.
SELECT
    date,
    count(booking_id) AS rides,
    count(*) FILTER (booking_status = 'Completed') AS completed,
    count(DISTINCT customer_id) AS customers,
    count(DISTINCT driver_id) AS drivers,
    coalesce(
        100 * (count(*) FILTER (cancelled_rides_by_driver = '1') + count(*) FILTER (incomplete_rides = '1'))
            / nullif(rides, 0),
        0
    ) AS cancel_percent,
    coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS revenue,
    coalesce(sum(ride_distance) FILTER (booking_status = 'Completed'), 0) AS distance,
    coalesce(revenue / nullif(distance, 0), 0) AS value_per_km
FROM $calendar_days
LEFT JOIN gold_rides USING (date_key)
GROUP BY date
