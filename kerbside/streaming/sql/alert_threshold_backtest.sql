-- Alerting windows for each trial threshold.
WITH trials AS (
    SELECT 'cancel_rate' AS alert_type, unnest([1, 2, 3, 5, 10, 20]) AS threshold
    UNION ALL
    SELECT 'value_per_km', unnest([30, 40, 50, 60, 80, 100])
)
SELECT
    alert_type,
    trials.threshold,
    count(window_start) AS total_windows,
    count(*) FILTER (metric > trials.threshold) AS alert_windows,
    coalesce(sum(rides) FILTER (metric > trials.threshold), 0)::BIGINT AS alert_rides
FROM trials
LEFT JOIN $rule_windows USING (alert_type)
GROUP BY alert_type, trials.threshold
