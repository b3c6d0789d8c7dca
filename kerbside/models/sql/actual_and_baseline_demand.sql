-- The exact counts that stand beside each forecast.
WITH rides AS $dated_facts,
wanted AS (
    SELECT key, DATE '2024-10-01' + unnest(range(14))::INTEGER AS day
    FROM (SELECT DISTINCT pickup_location_key AS key FROM rides WHERE date < '2024-10-01')
)
SELECT
    key,
    day,
    count(*) FILTER (date = day) AS actual_rides,
    count(*) FILTER (date BETWEEN '2024-09-24' AND '2024-09-30' AND dayofweek(date) = dayofweek(day)) AS baseline_rides
FROM wanted
JOIN rides ON pickup_location_key = key
GROUP BY ALL
