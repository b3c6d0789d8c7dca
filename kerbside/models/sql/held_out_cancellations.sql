-- The bookings that the risk model scores, with their wait and whether they were cancelled.
SELECT booking_id, avg_vtat, '1' IN (cancelled_rides_by_customer, cancelled_rides_by_driver) IS TRUE AS outcome
FROM gold_rides
WHERE date_key >= 20240901
