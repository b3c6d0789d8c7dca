-- All fares of each month and vehicle type in rising order, to locate the estimated quantiles in.
SELECT month, vehicle_type, list(booking_value ORDER BY booking_value) AS fares
FROM $dated_facts
WHERE booking_status = 'Completed' AND booking_value IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
