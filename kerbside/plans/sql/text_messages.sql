-- Every message with its position and its 22 fields as text.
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
    doc ->> 'Avg_VTAT' AS avg_vtat,
    doc ->> 'Avg_CTAT' AS avg_ctat,
    doc ->> 'Cancelled_Rides_by_Customer' AS cancelled_rides_by_customer,
    doc ->> 'Reason_for_cancelling_by_Customer' AS reason_for_cancelling_by_customer,
    doc ->> 'Cancelled_Rides_by_Driver' AS cancelled_rides_by_driver,
    doc ->> 'Driver_Cancellation_Reason' AS driver_cancellation_reason,
    doc ->> 'Incomplete_Rides' AS incomplete_rides,
    doc ->> 'Incomplete_Rides_Reason' AS incomplete_rides_reason,
    doc ->> 'Booking_Value' AS booking_value,
    doc ->> 'Ride_Distance' AS ride_distance,
    doc ->> 'Driver_Ratings' AS driver_ratings,
    doc ->> 'Customer_Rating' AS customer_rating,
    doc ->> 'Payment_Method' AS payment_method,
    doc ->> 'Driver_ID' AS driver_id
FROM $log_objects
