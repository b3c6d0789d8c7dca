-- Rows of the eight tables before and after each of two runs on the stored lake.
WITH replayed AS (FROM bronze_rides UNION ALL FROM $bronze_replay),
silver AS (WITH bronze_rides AS (FROM replayed) FROM $silver_incremental_load),
stored AS (
    SELECT 'bronze' AS table_name, booking_id AS key FROM bronze_rides
    UNION ALL SELECT 'silver', booking_id FROM silver_rides
    UNION ALL SELECT 'fact_rides', booking_id FROM gold_rides
    UNION ALL SELECT 'dim_customer', customer_id FROM gold_customers
    UNION ALL SELECT 'dim_driver', driver_id FROM gold_drivers
    UNION ALL SELECT 'dim_location', location FROM gold_locations
    UNION ALL SELECT 'dim_payment', payment_method FROM gold_payments
),
offered AS (
    SELECT 'silver' AS table_name, booking_id AS key FROM silver
    UNION SELECT 'fact_rides', booking_id FROM silver
    UNION SELECT 'dim_customer', customer_id FROM silver
    UNION SELECT 'dim_driver', driver_id FROM silver
    UNION SELECT 'dim_location', unnest([pickup_location, drop_location]) FROM silver
    UNION SELECT 'dim_payment', payment_method FROM silver
    UNION SELECT 'dim_date', date::VARCHAR FROM $calendar_days
),
kept AS (FROM stored WHERE table_name <> 'dim_payment'),
changes AS (
    SELECT table_name, 1 AS at_start, 0 AS after_first, 0 AS after_second FROM stored
    UNION ALL SELECT table_name, 0, 1, 1 FROM kept
    UNION ALL SELECT table_name, 0, 1, 1 FROM (FROM offered EXCEPT FROM kept)
    UNION ALL SELECT 'bronze', 0, 1, 2 FROM ride_log
)
SELECT
    table_name,
    sum(at_start)::BIGINT AS rows_before,
    sum(after_first)::BIGINT AS rows_after_first,
    sum(after_second)::BIGINT AS rows_after_second
FROM changes
GROUP BY table_name
