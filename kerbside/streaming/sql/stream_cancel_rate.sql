-- Failed rides per minute of arrival.
SELECT
    date_trunc('minute', log_time) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    count(*) AS total_rides,
    sum(cancelled_rides_by_driver)::BIGINT AS driver_cancel,
    sum(incomplete_rides)::BIGINT AS incomplete,
    100 * (coalesce(driver_cancel, 0) + coalesce(incomplete, 0)) / total_rides AS cancel_percent
FROM $first_messages
GROUP BY window_start
