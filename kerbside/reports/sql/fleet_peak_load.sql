-- Completed rides cut at each midnight; the load is counted afresh at the start of every piece.
WITH days AS (
    SELECT *, unnest(range(start::DATE::TIMESTAMP, finish, INTERVAL 1 DAY))::DATE AS date FROM $timed_rides
),
pieces AS (
    SELECT date, vehicle_type, greatest(start, date::TIMESTAMP) AS opens, least(finish, (date + 1)::TIMESTAMP) AS closes
    FROM days
),
loads AS (
    SELECT
        *,
        (
            SELECT count(*) FROM pieces AS others
            WHERE others.date = pieces.date
                AND others.vehicle_type IS NOT DISTINCT FROM pieces.vehicle_type
                AND others.opens <= pieces.opens AND others.closes > pieces.opens
        ) AS under_way
    FROM pieces
)
SELECT
    date,
    vehicle_type,
    count(*) AS rides,
    sum(date_diff('second', opens, closes))::DOUBLE / 3600 AS ride_hours,
    max(under_way) AS peak_rides,
    first(opens ORDER BY under_way DESC, opens) AS peak_at
FROM loads
GROUP BY date, vehicle_type
