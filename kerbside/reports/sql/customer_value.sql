-- One row per customer with a ride.
WITH usual AS (
    SELECT customer_id, pickup_location_key AS usual_pickup_key
    FROM gold_rides
    WHERE pickup_location_key IS NOT NULL
    GROUP BY customer_id, pickup_location_key
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, pickup_location_key) = 1
)
SELECT
    f.customer_id,
    (SELECT min(customer_name) FROM gold_customers AS c WHERE c.customer_id = f.customer_id) AS customer_name,
    count(*) AS rides,
    count(*) FILTER (booking_status = 'Completed') AS completed,
    coalesce(sum(booking_value) FILTER (booking_status = 'Completed'), 0) AS spend,
    min(date) AS first_date,
    max(date) AS last_date,
    usual_pickup_key,
    rank() OVER (ORDER BY completed DESC) AS customer_rank
FROM $dated_facts AS f
LEFT JOIN usual ON usual.customer_id = f.customer_id
WHERE f.customer_id IS NOT NULL
GROUP BY f.customer_id, usual_pickup_key
