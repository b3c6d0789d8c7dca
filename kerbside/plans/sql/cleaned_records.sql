-- The rows of the enclosing statement's records that have an id, trimmed and typed.
WITH typed AS (
    SELECT * REPLACE (
        try_strptime(regexp_extract(trim(date, ' '), '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y')::DATE AS date,
        nullif(regexp_extract(trim(time, ' '), '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '') AS time,
        trim(booking_id, ' ') AS booking_id,
        trim(booking_status, ' ') AS booking_status,
        trim(customer_id, ' ') AS customer_id,
        trim(vehicle_type, ' ') AS vehicle_type,
        trim(pickup_location, ' ') AS pickup_location,
        trim(drop_location, ' ') AS drop_location,
        TRY_CAST(regexp_extract(trim(avg_vtat, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS avg_vtat,
        TRY_CAST(regexp_extract(trim(avg_ctat, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS avg_ctat,
        trim(cancelled_rides_by_customer, ' ') AS cancelled_rides_by_customer,
        trim(reason_for_cancelling_by_customer, ' ') AS reason_for_cancelling_by_customer,
        trim(cancelled_rides_by_driver, ' ') AS cancelled_rides_by_driver,
        trim(driver_cancellation_reason, ' ') AS driver_cancellation_reason,
        trim(incomplete_rides, ' ') AS incomplete_rides,
        trim(incomplete_rides_reason, ' ') AS incomplete_rides_reason,
        TRY_CAST(regexp_extract(trim(booking_value, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS booking_value,
        TRY_CAST(regexp_extract(trim(ride_distance, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS ride_distance,
        TRY_CAST(regexp_extract(trim(driver_ratings, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS driver_ratings,
        TRY_CAST(regexp_extract(trim(customer_rating, ' '), '^\d+(\.\d+)?$') AS DOUBLE) AS customer_rating,
        trim(payment_method, ' ') AS payment_method,
        trim(driver_id, ' ') AS driver_id
    )
    FROM records
    WHERE booking_id IS NOT NULL
)
SELECT
    booking_id,
    * EXCLUDE (booking_id),
    year(date)::INTEGER AS year,
    month(date)::INTEGER AS month,
    day(date)::INTEGER AS day
FROM typed
