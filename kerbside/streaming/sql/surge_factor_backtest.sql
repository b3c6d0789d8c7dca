-- For each trial factor, the bookings in surge windows against all others.
WITH counts AS (
    SELECT
        pickup_location,
        time_bucket(INTERVAL 5 MINUTE, log_time) AS window_start,
        count(*) AS bookings,
        coalesce(sum(cancelled_rides_by_driver), 0) + coalesce(sum(incomplete_rides), 0) AS failed,
        coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS value,
        coalesce(sum(ride_distance) FILTER (booking_status = 'Completed'), 0) AS distance
    FROM $first_messages
    WHERE pickup_location IS NOT NULL
    GROUP BY ALL
),
demand AS (
    SELECT *, sum(bookings) OVER last_hour - bookings AS hour_before
    FROM counts
    WINDOW last_hour AS (PARTITION BY pickup_location ORDER BY window_start RANGE INTERVAL 60 MINUTE PRECEDING)
),
judged AS (
    SELECT *, bookings >= 3 AND 12 * bookings > factor * hour_before AS surges
    FROM (SELECT unnest([2, 3, 5, 10, 20]) AS factor)
    LEFT JOIN demand ON true
)
SELECT
    factor,
    count(*) FILTER (surges) AS triggers,
    coalesce(sum(bookings) FILTER (surges), 0)::BIGINT AS rides,
    100 * sum(failed) FILTER (surges) / sum(bookings) FILTER (surges) AS cancel_percent,
    100 * sum(failed) FILTER (NOT surges) / sum(bookings) FILTER (NOT surges) AS other_cancel_percent,
    sum(value) FILTER (surges) / nullif(sum(distance) FILTER (surges), 0) AS value_per_km,
    sum(value) FILTER (NOT surges) / nullif(sum(distance) FILTER (NOT surges), 0) AS other_value_per_km
FROM judged
GROUP BY factor
