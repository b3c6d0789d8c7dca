-- Every bronze value, classified.
WITH cells AS (
    SELECT column_name, raw, trim(raw, ' ') AS text
    FROM bronze_rides UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(*)))
),
judged AS (
    SELECT
        *,
        CASE
            WHEN column_name = 'date' THEN try_strptime(regexp_extract(text, '^\d\d-\d\d-\d{4}$'), '%d-%m-%Y') IS NULL
            WHEN column_name = 'time' THEN NOT regexp_full_match(text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            WHEN column_name IN (
                'avg_vtat', 'avg_ctat', 'booking_value', 'ride_distance', 'driver_ratings', 'customer_rating'
            ) THEN NOT regexp_full_match(text, '\d+(\.\d+)?')
        END AS rejected
    FROM cells
)
SELECT
    column_name,
    count(*) AS total_rows,
    count(*) - count(raw) AS null_values,
    count(*) FILTER (text = '') AS blank_values,
    count(*) FILTER (text <> '' AND text <> raw) AS padded_values,
    count(*) FILTER (text <> '' AND rejected) AS rejected_values,
    count(DISTINCT text) AS distinct_values
FROM judged
GROUP BY column_name
