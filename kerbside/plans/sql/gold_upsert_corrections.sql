-- Every booking of silver as a fact, and the stored facts that silver lacks. A name without a key is new.
WITH offered AS (
    SELECT
        *,
        (SELECT min(location_key) FROM gold_locations WHERE location = pickup_location) AS pickup_location_key,
        (SELECT min(location_key) FROM gold_locations WHERE location = drop_location) AS drop_location_key,
        (SELECT min(payment_key) FROM gold_payments AS p WHERE p.payment_method = rides.payment_method) AS payment_key
    FROM $facts_by_name AS rides
),
comparable AS (
    SELECT * EXCLUDE (pickup_location, drop_location, payment_method) FROM offered
    WHERE (pickup_location IS NULL) = (pickup_location_key IS NULL)
        AND (drop_location IS NULL) = (drop_location_key IS NULL)
        AND (payment_method IS NULL) = (payment_key IS NULL)
),
both_sides AS (FROM gold_rides UNION ALL BY NAME FROM comparable),
same AS (SELECT * FROM both_sides GROUP BY ALL HAVING count(*) = 2),
merged AS (
    FROM gold_rides WHERE booking_id NOT IN (SELECT booking_id FROM offered)
    UNION ALL BY NAME
    FROM offered
)
SELECT
    * EXCLUDE (pickup_location_key, drop_location_key, payment_key, pickup_location, drop_location, payment_method),
    coalesce((SELECT min(location) FROM gold_locations WHERE location_key = pickup_location_key), pickup_location)
        AS pickup_location,
    coalesce((SELECT min(location) FROM gold_locations WHERE location_key = drop_location_key), drop_location)
        AS drop_location,
    coalesce(
        (SELECT min(p.payment_method) FROM gold_payments AS p WHERE p.payment_key = merged.payment_key),
        merged.payment_method
    ) AS payment_method,
    CASE
        WHEN booking_id NOT IN (SELECT booking_id FROM gold_rides) THEN 'inserted'
        WHEN booking_id IN (SELECT booking_id FROM offered EXCEPT SELECT booking_id FROM same) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM merged
