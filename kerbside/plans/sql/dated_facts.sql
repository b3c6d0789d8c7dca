-- Every fact with its calendar fields and its start; these are null where day or time are unknown.
SELECT
    rides.*,
    days.* EXCLUDE (date_key),
    CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN date + time::TIME END AS start
FROM gold_rides AS rides
LEFT JOIN $calendar_days AS days ON days.date_key = rides.date_key
