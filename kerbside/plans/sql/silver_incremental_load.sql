-- The stored bookings, and the cleaned ones that were not stored.
SELECT *, false AS is_new FROM silver_rides
UNION ALL
SELECT *, true FROM $silver_first_load WHERE booking_id NOT IN (SELECT booking_id FROM silver_rides)
