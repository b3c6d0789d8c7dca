-- Failed rides per minute of booking time, with late bookings counted apart.
WITH timed AS (
    SELECT *, log_time > booked + INTERVAL 10 MINUTE AS late
    FROM (WITH records AS $first_messages FROM $with_booking_time)
    WHERE booked IS NOT NULL
)
SELECT
    date_trunc('minute', booked) AS window_start,
    count(*) FILTER (NOT late) AS total_rides,
    count(*) FILTER (late) AS late_rides,
    sum(if(late, 0, coalesce(cancelled_rides_by_driver, 0)::BIGINT + coalesce(incomplete_rides, 0)))::BIGINT AS failed,
    CASE WHEN total_rides > 0 THEN 100 * failed / total_rides ELSE 0 END AS cancel_percent
FROM timed
GROUP BY window_start
