-- Both ends of every completed ride.
WITH ends AS (
    SELECT time_of_day, unnest([pickup_location_key, drop_location_key]) AS location_key, unnest([-1, 1]) AS flow
    FROM gold_rides
    WHERE booking_status = 'Completed'
)
SELECT
    location_key,
    time_of_day,
    (SELECT min(location) FROM gold_locations AS l WHERE l.location_key = ends.location_key) AS location,
    count(*) FILTER (flow < 0) AS departures,
    count(*) FILTER (flow > 0) AS arrivals,
    sum(flow)::BIGINT AS net_inflow
FROM ends
WHERE location_key IS NOT NULL
GROUP BY location_key, time_of_day
