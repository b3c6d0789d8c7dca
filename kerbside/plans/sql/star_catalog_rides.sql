-- Each fact with the smallest matching value of every dimension.
SELECT
    booking_id,
    date,
    day_name,
    (SELECT min(customer_name) FROM gold_customers AS c WHERE c.customer_id = rides.customer_id) AS customer_name,
    (SELECT min(d.vehicle_type) FROM gold_drivers AS d WHERE d.driver_id = rides.driver_id) AS driver_vehicle_type,
    (SELECT min(location) FROM gold_locations WHERE location_key = pickup_location_key) AS pickup_location,
    (SELECT min(location) FROM gold_locations WHERE location_key = drop_location_key) AS drop_location,
    (SELECT min(payment_method) FROM gold_payments AS p WHERE p.payment_key = rides.payment_key) AS payment_method,
    booking_status,
    booking_value
FROM $dated_facts AS rides
