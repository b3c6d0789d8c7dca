-- The routes with at least one in 500 of the rides whose ends are both known.
SELECT pickup_location, drop_location, count(*) AS rides, (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM silver_rides
WHERE pickup_location IS NOT NULL AND drop_location IS NOT NULL
GROUP BY pickup_location, drop_location
QUALIFY 500 * rides >= total_rides
