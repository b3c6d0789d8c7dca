-- Top-level field names and JSON types over all objects in the log.
SELECT
    field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    field.key IN (
        'Date', 'Time', 'Booking_ID', 'Booking_Status', 'Customer_ID', 'Vehicle_Type', 'Pickup_Location',
        'Drop_Location', 'Avg_VTAT', 'Avg_CTAT', 'Cancelled_Rides_by_Customer', 'Reason_for_cancelling_by_Customer',
        'Cancelled_Rides_by_Driver', 'Driver_Cancellation_Reason', 'Incomplete_Rides', 'Incomplete_Rides_Reason',
        'Booking_Value', 'Ride_Distance', 'Driver_Ratings', 'Customer_Rating', 'Payment_Method', 'Driver_ID'
    ) AS in_schema,
    count(*) AS messages,
    min(log_time) AS first_seen,
    max(log_time) AS last_seen
FROM $log_objects AS message, LATERAL json_each(message.doc) AS field
GROUP BY ALL
