-- Every linked member with the smallest customer that reaches it.
WITH RECURSIVE links AS (
    SELECT customer_id, driver_id
    FROM gold_rides
    WHERE booking_status = 'Completed' AND customer_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY customer_id, driver_id
    QUALIFY count(*) >= 3 AND 5 * count(*) >= sum(count(*)) OVER (PARTITION BY customer_id)
),
steps AS (
    SELECT 'customer' AS member_type, customer_id AS member_id, 'driver' AS next_type, driver_id AS next_id FROM links
    UNION ALL
    SELECT 'driver', driver_id, 'customer', customer_id FROM links
),
reached AS (
    SELECT 'customer' AS member_type, customer_id AS member_id, customer_id AS origin FROM links
    UNION
    SELECT next_type, next_id, origin FROM reached JOIN steps USING (member_type, member_id)
)
SELECT
    member_type,
    member_id,
    min(origin) AS group_id,
    count(*) FILTER (member_type = 'customer') OVER (PARTITION BY group_id) AS group_customers,
    count(*) FILTER (member_type = 'driver') OVER (PARTITION BY group_id) AS group_drivers
FROM reached
GROUP BY member_type, member_id
