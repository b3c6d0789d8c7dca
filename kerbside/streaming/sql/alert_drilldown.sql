-- The three pickup locations with the most failed rides in each alerting minute.
WITH places AS (
    SELECT
        date_trunc('minute', log_time) AS window_start,
        pickup_location,
        count(*) AS rides,
        (coalesce(sum(cancelled_rides_by_driver), 0) + coalesce(sum(incomplete_rides), 0))::BIGINT AS failed
    FROM $first_messages
    GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY failed DESC, pickup_location))::INTEGER AS location_rank,
    pickup_location,
    rides,
    failed,
    cancel_percent
FROM places
JOIN $stream_cancel_rate USING (window_start)
WHERE cancel_percent > 3 AND failed > 0
QUALIFY location_rank <= 3
