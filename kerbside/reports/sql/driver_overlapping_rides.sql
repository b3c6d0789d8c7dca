-- Pairs of completed rides in which the later starts before the earlier has ended.
WITH timed AS (FROM $dated_facts WHERE booking_status = 'Completed' AND start IS NOT NULL)
SELECT
    earlier.booking_id AS first_booking_id,
    later.booking_id AS second_booking_id,
    earlier.driver_id,
    date_diff('second', earlier.start, later.start) AS gap_seconds
FROM timed AS earlier
JOIN timed AS later ON later.driver_id = earlier.driver_id
WHERE (earlier.start, earlier.booking_id) < (later.start, later.booking_id)
    AND gap_seconds < round(earlier.avg_ctat * 60)
