-- Both alert rules over silver, by booking time.
WITH timed AS (
    SELECT
        *,
        date + time::TIME AS booked,
        coalesce(TRY_CAST(regexp_extract(cancelled_rides_by_driver, '^\d{1,9}$') AS BIGINT), 0)
            + coalesce(TRY_CAST(regexp_extract(incomplete_rides, '^\d{1,9}$') AS BIGINT), 0) AS failed
    FROM silver_rides
    WHERE date IS NOT NULL AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT
    'cancel_rate' AS alert_type,
    date_trunc('minute', booked) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS rides,
    100 * sum(failed) / count(*) AS metric
FROM timed
GROUP BY window_start
HAVING metric > 3
UNION ALL
SELECT
    'value_per_km',
    time_bucket(INTERVAL 5 MINUTE, booked) AS window_start,
    window_start + INTERVAL 5 MINUTE,
    count(*),
    sum(booking_value) / nullif(sum(ride_distance), 0) AS metric
FROM timed
WHERE booking_status = 'Completed'
GROUP BY window_start
HAVING metric > 50
