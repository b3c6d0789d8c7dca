-- Every day with its number of silver bookings.
SELECT days.*, (SELECT count(*) FROM silver_rides WHERE silver_rides.date = days.date) AS silver_bookings
FROM $calendar_days AS days
