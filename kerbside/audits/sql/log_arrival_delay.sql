-- Delays between booking and arrival, per hour of arrival.
WITH records AS $text_messages,
delays AS (
    SELECT log_time, date_diff('second', booked, date_trunc('second', log_time)) AS delay FROM $with_booking_time
)
SELECT
    date_trunc('hour', log_time) AS arrival_hour,
    count(*) AS messages,
    count(*) - count(delay) AS undated,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 600) AS late,
    list(delay ORDER BY delay)[(count(delay) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay)[(count(delay) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY arrival_hour
