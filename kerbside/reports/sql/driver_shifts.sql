-- Rides cut wherever two starts lie more than two hours apart.
WITH marked AS (
    SELECT
        *,
        coalesce(start > lag(start) OVER (PARTITION BY driver_id ORDER BY start) + INTERVAL 2 HOUR, true) AS opens
    FROM $dated_facts
    WHERE start IS NOT NULL AND driver_id IS NOT NULL
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY driver_id ORDER BY start) AS shift FROM marked)
SELECT
    driver_id,
    min(start) AS shift_start,
    max(start) AS last_start,
    count(*) AS rides,
    count(*) FILTER (booking_status = 'Completed') AS completed,
    coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS revenue
FROM numbered
GROUP BY driver_id, shift
