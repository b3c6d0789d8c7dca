-- Every message with typed fields. A quoted number keeps its quotes under ->, so its cast fails.
SELECT
    log_partition,
    log_offset,
    log_time,
    doc ->> 'Date' AS date,
    doc ->> 'Time' AS time,
    doc ->> 'Booking_ID' AS booking_id,
    doc ->> 'Booking_Status' AS booking_status,
    doc ->> 'Customer_ID' AS customer_id,
    doc ->> 'Vehicle_Type' AS vehicle_type,
    doc ->> 'Pickup_Location' AS pickup_location,
    doc ->> 'Drop_Location' AS drop_location,
    TRY_CAST((doc -> 'Avg_VTAT')::VARCHAR AS DOUBLE) AS avg_vtat,
    TRY_CAST((doc -> 'Avg_CTAT')::VARCHAR AS DOUBLE) AS avg_ctat,
    TRY_CAST(regexp_extract(doc -> 'Cancelled_Rides_by_Customer', '^-?[0-9]+$') AS INTEGER)
        AS cancelled_rides_by_customer,
    doc ->> 'Reason_for_cancelling_by_Customer' AS reason_for_cancelling_by_customer,
    TRY_CAST(regexp_extract(doc -> 'Cancelled_Rides_by_Driver', '^-?[0-9]+$') AS INTEGER) AS cancelled_rides_by_driver,
    doc ->> 'Driver_Cancellation_Reason' AS driver_cancellation_reason,
    TRY_CAST(regexp_extract(doc -> 'Incomplete_Rides', '^-?[0-9]+$') AS INTEGER) AS incomplete_rides,
    doc ->> 'Incomplete_Rides_Reason' AS incomplete_rides_reason,
    TRY_CAST((doc -> 'Booking_Value')::VARCHAR AS DOUBLE) AS booking_value,
    TRY_CAST((doc -> 'Ride_Distance')::VARCHAR AS DOUBLE) AS ride_distance,
    TRY_CAST((doc -> 'Driver_Ratings')::VARCHAR AS DOUBLE) AS driver_ratings,
    TRY_CAST((doc -> 'Customer_Rating')::VARCHAR AS DOUBLE) AS customer_rating,
    doc ->> 'Payment_Method' AS payment_method,
    doc ->> 'Driver_ID' AS driver_id
FROM $log_objects
