-- Windows that alert by each booking's first values but not by its latest, or the other way.
WITH latest AS (
    SELECT *, min(log_time) OVER (PARTITION BY booking_id) AS first_arrival
    FROM $decode_typed_messages
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY log_time DESC, log_partition DESC, log_offset DESC) = 1
),
corrected AS (
    SELECT
        'cancel_rate' AS alert_type,
        date_trunc('minute', first_arrival) AS window_start,
        3::DOUBLE AS threshold,
        100 * (coalesce(sum(cancelled_rides_by_driver), 0) + coalesce(sum(incomplete_rides), 0)) / count(*)
            AS corrected_metric
    FROM latest
    GROUP BY window_start
    UNION ALL
    SELECT
        'value_per_km',
        time_bucket(INTERVAL 5 MINUTE, first_arrival) AS window_start,
        50,
        CASE WHEN sum(ride_distance) <> 0 THEN sum(booking_value) / sum(ride_distance) ELSE 0 END
    FROM latest
    WHERE booking_status = 'Completed'
    GROUP BY window_start
)
SELECT
    alert_type,
    window_start,
    threshold,
    metric,
    corrected_metric,
    if(metric > threshold, 'false_alarm', 'missed') AS verdict
FROM $rule_windows AS streamed
FULL JOIN corrected USING (alert_type, window_start, threshold)
WHERE coalesce(metric > threshold, false) <> coalesce(corrected_metric > threshold, false)
