-- Each completed ride with its driver's first booking at or after its end, per place and time of the drop-off.
WITH paired AS (
    SELECT
        trips.drop_location_key,
        hour(trips.finish) AS hour,
        later.pickup_location_key AS next_pickup_key,
        date_diff('second', trips.finish, later.start) AS idle_seconds
    FROM $timed_rides AS trips
    LEFT JOIN $timed_rides AS later ON later.driver_id = trips.driver_id AND later.start >= trips.finish
    WHERE trips.finish IS NOT NULL AND trips.driver_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trips.booking_id ORDER BY later.start, later.booking_id) = 1
)
SELECT
    drop_location_key,
    CASE WHEN hour < 12 THEN 'Morning' WHEN hour < 16 THEN 'Afternoon' WHEN hour < 20 THEN 'Evening' ELSE 'Night' END
        AS time_of_day,
    count(*) AS rides,
    count(idle_seconds) AS followed,
    count(*) FILTER (next_pickup_key = drop_location_key) AS followed_there,
    avg(idle_seconds) / 60 AS avg_idle_minutes,
    count(*) FILTER (idle_seconds > 7200) AS long_waits,
    avg(idle_seconds) FILTER (idle_seconds <= 7200) / 60 AS avg_short_minutes
FROM paired
GROUP BY ALL
