-- Silver as facts, with names in place of the surrogate keys.
SELECT
    rides.* EXCLUDE (date, year, month, day),
    days.date_key,
    CASE
        WHEN NOT regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'Night'
        WHEN time < '12' THEN 'Morning'
        WHEN time < '16' THEN 'Afternoon'
        WHEN time < '20' THEN 'Evening'
        ELSE 'Night'
    END AS time_of_day,
    CASE WHEN booking_status = 'Completed' AND ride_distance > 0 THEN booking_value / ride_distance END
        AS fare_per_distance
FROM silver_rides AS rides
LEFT JOIN $calendar_days AS days ON days.date = rides.date
