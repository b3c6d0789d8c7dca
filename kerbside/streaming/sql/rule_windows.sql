-- The final windows of both alert rules.
SELECT
    'cancel_rate' AS alert_type,
    window_start,
    window_end,
    total_rides AS rides,
    cancel_percent AS metric,
    3::DOUBLE AS threshold
FROM $stream_cancel_rate
UNION ALL
SELECT 'value_per_km', window_start, window_end, completed_rides, value_per_km, 50
FROM $stream_value_per_km
