-- The facts of any year with their start, and with their finish if they were completed and took some time.
SELECT
    *,
    CASE WHEN booking_status = 'Completed' AND round(avg_ctat * 60) > 0
        THEN start + to_seconds(round(avg_ctat * 60)::BIGINT) END AS finish
FROM (
    SELECT *, try_strptime(date_key || ' ' || time, '%Y%m%d %H:%M:%S') AS start
    FROM gold_rides
    WHERE regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
WHERE start IS NOT NULL
