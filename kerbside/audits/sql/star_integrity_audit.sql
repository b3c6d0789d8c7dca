-- For each fact and foreign key, the number of dimension rows that it finds.
WITH found AS (
    SELECT
        'customer_id' AS column_name,
        customer_id AS key,
        (SELECT count(*) FROM gold_customers AS d WHERE d.customer_id = f.customer_id) AS members
    FROM gold_rides AS f
    UNION ALL
    SELECT 'driver_id', driver_id, (SELECT count(*) FROM gold_drivers AS d WHERE d.driver_id = f.driver_id)
    FROM gold_rides AS f
    UNION ALL
    SELECT
        'pickup_location_key',
        pickup_location_key,
        (SELECT count(*) FROM gold_locations WHERE location_key = pickup_location_key)
    FROM gold_rides
    UNION ALL
    SELECT
        'drop_location_key',
        drop_location_key,
        (SELECT count(*) FROM gold_locations WHERE location_key = drop_location_key)
    FROM gold_rides
    UNION ALL
    SELECT 'payment_key', payment_key, (SELECT count(*) FROM gold_payments AS d WHERE d.payment_key = f.payment_key)
    FROM gold_rides AS f
    UNION ALL
    SELECT 'date_key', date_key, (date IS NOT NULL)::BIGINT FROM $dated_facts
)
SELECT
    column_name,
    count(*) - count(key) AS null_refs,
    count(key) FILTER (members = 0) AS orphan_refs,
    count(*) FILTER (members = 1) AS matched_refs,
    count(*) FILTER (members > 1) AS ambiguous_refs,
    count(DISTINCT key) FILTER (members = 0) AS orphan_keys
FROM found
GROUP BY column_name
