-- Runs of alerts in which each window starts where the one before ends.
WITH marked AS (
    SELECT
        *,
        window_start IS DISTINCT FROM lag(window_end) OVER (PARTITION BY alert_type ORDER BY window_start) AS opens
    FROM $stream_alerts_restart
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY alert_type ORDER BY window_start) AS episode FROM marked
)
SELECT
    alert_type,
    min(window_start) AS episode_start,
    max(window_end) AS episode_end,
    count(*) AS alert_windows,
    sum(rides)::BIGINT AS rides,
    max(metric) AS peak_metric
FROM numbered
GROUP BY alert_type, episode
