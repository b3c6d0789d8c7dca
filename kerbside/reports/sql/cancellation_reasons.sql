-- Reasons per kind of failure.
WITH failures AS (
    SELECT 'customer' AS kind, reason_for_cancelling_by_customer AS reason, avg_vtat
    FROM gold_rides WHERE cancelled_rides_by_customer = '1'
    UNION ALL
    SELECT 'driver', driver_cancellation_reason, avg_vtat FROM gold_rides WHERE cancelled_rides_by_driver = '1'
    UNION ALL
    SELECT 'incomplete', incomplete_rides_reason, avg_vtat FROM gold_rides WHERE incomplete_rides = '1'
)
SELECT
    kind,
    reason,
    count(*) AS rides,
    rides / sum(rides) OVER (PARTITION BY kind) AS share,
    rank() OVER (PARTITION BY kind ORDER BY rides DESC) AS reason_rank,
    avg(avg_vtat) AS avg_wait
FROM failures
GROUP BY kind, reason
