-- The cleaned first message of each booking that is not stored.
FROM $first_bookings
WHERE booking_id NOT IN (SELECT booking_id FROM silver_rides)
