-- Rows and keys of the enclosing statement's silver, and of the star that it gives in an empty gold layer.
WITH keys AS (
    SELECT 'silver' AS table_name, booking_id AS key FROM silver
    UNION ALL SELECT 'fact_rides', booking_id FROM silver
    UNION ALL SELECT DISTINCT 'dim_customer', customer_id FROM silver
    UNION ALL SELECT DISTINCT 'dim_driver', driver_id FROM silver
    UNION ALL SELECT DISTINCT 'dim_location', unnest([pickup_location, drop_location]) FROM silver
    UNION ALL SELECT DISTINCT 'dim_payment', payment_method FROM silver
    UNION ALL SELECT 'dim_date', date::VARCHAR FROM $calendar_days
)
SELECT table_name, count(*) AS row_count, count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS null_keys
FROM keys
GROUP BY table_name
