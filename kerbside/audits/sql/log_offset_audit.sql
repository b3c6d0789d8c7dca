-- Each message against the one before it in its partition.
WITH compared AS (
    SELECT
        *,
        log_offset - lag(log_offset) OVER by_offset > 1 AS skips,
        log_time < lag(log_time) OVER by_offset AS steps_back
    FROM ride_log
    WINDOW by_offset AS (PARTITION BY log_partition ORDER BY log_offset)
)
SELECT
    log_partition,
    count(*) AS messages,
    min(log_offset) AS first_offset,
    max(log_offset) AS last_offset,
    count(*) FILTER (skips) AS gaps,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (steps_back) AS clock_steps_back
FROM compared
GROUP BY log_partition
