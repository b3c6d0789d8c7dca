-- The total variation distance between silver and the stored facts, column by column.
WITH rides AS (
    SELECT true AS arriving, * FROM $facts_by_name
    UNION ALL BY NAME
    SELECT false AS arriving, * FROM gold_rides
),
cells AS (
    SELECT arriving, column_name, value
    FROM rides UNPIVOT INCLUDE NULLS (value FOR column_name IN (booking_status, vehicle_type, time_of_day))
    UNION ALL
    SELECT
        arriving,
        column_name,
        CASE WHEN number > 2000 THEN 'over 2000' ELSE (
            SELECT 'up to ' || min(band_end)
            FROM unnest([0, 1, 2, 3, 4, 5, 10, 20, 30, 50, 100, 200, 300, 500, 1000, 2000]) AS bands(band_end)
            WHERE number <= band_end
        ) END
    FROM rides UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (avg_vtat, avg_ctat, booking_value, ride_distance, driver_ratings, customer_rating)
    )
),
shares AS (
    SELECT
        column_name,
        value,
        count(*) FILTER (arriving) / (SELECT nullif(count(*), 0) FROM silver_rides) AS in_silver,
        count(*) FILTER (NOT arriving) / (SELECT nullif(count(*), 0) FROM gold_rides) AS in_gold
    FROM cells
    GROUP BY column_name, value
)
SELECT
    column_name,
    sum(abs(growth)) OVER (PARTITION BY column_name) / 2 AS distance,
    value AS most_grown,
    in_silver AS silver_share,
    in_gold AS gold_share
FROM (SELECT *, in_silver - in_gold AS growth FROM shares)
WHERE growth IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY growth DESC, value DESC NULLS LAST) = 1
