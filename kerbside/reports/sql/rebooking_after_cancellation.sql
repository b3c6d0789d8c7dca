-- Each cancellation with the first completed ride in the half hour after it.
WITH timed AS (FROM $dated_facts WHERE start IS NOT NULL AND customer_id IS NOT NULL)
SELECT
    cancelled.booking_id,
    cancelled.customer_id,
    if(cancelled.cancelled_rides_by_driver = '1', 'driver', 'customer') AS cancelled_by,
    later.booking_id AS next_booking_id,
    date_diff('second', cancelled.start, later.start) AS gap_seconds
FROM timed AS cancelled
LEFT JOIN (FROM timed WHERE booking_status = 'Completed') AS later
    ON later.customer_id = cancelled.customer_id
    AND later.start > cancelled.start
    AND later.start <= cancelled.start + INTERVAL 1800 SECOND
WHERE cancelled.cancelled_rides_by_customer = '1' OR cancelled.cancelled_rides_by_driver = '1'
QUALIFY row_number() OVER (PARTITION BY cancelled.booking_id ORDER BY later.start, later.booking_id) = 1
