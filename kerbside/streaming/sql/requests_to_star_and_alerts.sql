-- The size of every output when the posted bodies are the only input.
WITH ride_log AS (
    SELECT 0 AS log_partition, request_id AS log_offset, received_at AS log_time, encode(coalesce(body, '{}')) AS value
    FROM ride_requests
    WHERE json_valid(coalesce(body, '{}'))
),
alerts AS $stream_alerts_restart
SELECT 'refused' AS output_name, count(*) AS row_count FROM ride_requests WHERE NOT json_valid(body)
UNION ALL SELECT 'log', count(*) FROM ride_log
UNION ALL SELECT table_name, row_count FROM $batch_chain_run
UNION ALL SELECT 'cancel_rate_alerts', count(*) FROM alerts WHERE alert_type = 'cancel_rate'
UNION ALL SELECT 'value_per_km_alerts', count(*) FROM alerts WHERE alert_type = 'value_per_km'
