-- Bookings with several different cleaned rows, and the columns that hold several values.
WITH records AS (FROM bronze_rides),
cleaned AS (SELECT * EXCLUDE (year, month, day) FROM $cleaned_records),
cells AS (
    SELECT booking_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS position
    FROM (SELECT booking_id, [*COLUMNS(*)] AS texts FROM (SELECT COLUMNS(*)::VARCHAR FROM cleaned))
),
differing AS (
    SELECT booking_id, position, (SELECT any_value(json_keys(to_json(cleaned))) FROM cleaned)[position] AS name
    FROM (SELECT DISTINCT * FROM cells)
    GROUP BY booking_id, position
    HAVING count(*) > 1
)
SELECT
    booking_id,
    count(*) AS copies,
    count(DISTINCT ride) AS versions,
    (SELECT string_agg(name, ',' ORDER BY position) FROM differing AS d WHERE d.booking_id = ride.booking_id)
        AS differing_columns
FROM cleaned AS ride
GROUP BY booking_id
HAVING versions > 1
