-- Five-minute counts far above the location's hour before.
WITH counts AS (
    SELECT pickup_location, time_bucket(INTERVAL 5 MINUTE, log_time) AS window_start, count(*) AS rides
    FROM $first_messages
    WHERE pickup_location IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(rides) OVER last_hour - rides)::BIGINT AS previous_hour_rides
FROM counts
WINDOW last_hour AS (PARTITION BY pickup_location ORDER BY window_start RANGE INTERVAL 60 MINUTE PRECEDING)
QUALIFY rides >= 3 AND 4 * rides > previous_hour_rides
