-- Positions in each group's sorted waits.
WITH sorted AS (
    SELECT pickup_location_key, time_of_day, count(*) AS rides, list(avg_vtat ORDER BY avg_vtat) AS waits
    FROM gold_rides
    WHERE avg_vtat IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (waits),
    waits[(rides * 50 + 99) // 100] AS p50_wait,
    waits[(rides * 90 + 99) // 100] AS p90_wait,
    waits[(rides * 99 + 99) // 100] AS p99_wait,
    waits[rides] AS max_wait
FROM sorted
