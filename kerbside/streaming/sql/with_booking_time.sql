-- The enclosing statement's records with booked, null unless date and time are written exactly.
SELECT
    *,
    CASE
        WHEN regexp_full_match(date, '\d\d-\d\d-\d{4}') AND regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN try_strptime(date || ' ' || time, '%d-%m-%Y %H:%M:%S')
    END AS booked
FROM records
