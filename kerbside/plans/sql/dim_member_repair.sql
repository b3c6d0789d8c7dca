-- Each dimension's rows, and the facts that point to a member it lacks, before and after the repair.
WITH dangling AS (
    SELECT
        count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM gold_customers WHERE customer_id IS NOT NULL)
            AND customer_id IS NOT NULL) AS customers,
        count(*) FILTER (driver_id NOT IN (SELECT driver_id FROM gold_drivers WHERE driver_id IS NOT NULL)
            AND driver_id IS NOT NULL) AS drivers,
        count(*) FILTER (
            pickup_location_key NOT IN (SELECT location_key FROM gold_locations)
            OR drop_location_key NOT IN (SELECT location_key FROM gold_locations)
        ) AS locations,
        count(*) FILTER (payment_key NOT IN (SELECT payment_key FROM gold_payments)) AS payments
    FROM gold_rides
),
customers_after AS (
    SELECT customer_id FROM gold_customers UNION SELECT customer_id FROM gold_rides WHERE customer_id IS NOT NULL
),
drivers_after AS (SELECT driver_id FROM gold_drivers UNION SELECT driver_id FROM gold_rides WHERE driver_id IS NOT NULL)
SELECT
    'dim_customer' AS table_name,
    (SELECT count(*) FROM gold_customers) AS rows_before,
    customers AS dangling_facts_before,
    (SELECT count(*) FROM customers_after) AS rows_after,
    0::BIGINT AS dangling_facts_after
FROM dangling
UNION ALL
SELECT 'dim_driver', (SELECT count(*) FROM gold_drivers), drivers, (SELECT count(*) FROM drivers_after), 0
FROM dangling
UNION ALL
SELECT
    'dim_location',
    (SELECT count(*) FROM gold_locations),
    locations,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM gold_locations)),
    locations
FROM dangling
UNION ALL
SELECT
    'dim_payment',
    (SELECT count(*) FROM gold_payments),
    payments,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM gold_payments)),
    payments
FROM dangling
