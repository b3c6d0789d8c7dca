-- Each route with the first load that offers it.
SELECT pickup_location, drop_location, min(load) AS added_by_load
FROM (
    SELECT pickup_location, drop_location, 1 AS load FROM silver_rides
    UNION ALL
    SELECT trim(pickup_location, ' '), trim(drop_location, ' '), 2 FROM bronze_rides
)
GROUP BY ALL
