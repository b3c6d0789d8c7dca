-- Runs of one vehicle type in each driver's rides.
WITH marked AS (
    SELECT *, vehicle_type IS DISTINCT FROM lag(vehicle_type) OVER in_order AS changes
    FROM $dated_facts
    WHERE start IS NOT NULL AND driver_id IS NOT NULL AND vehicle_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY driver_id ORDER BY start, booking_id)
),
numbered AS (
    SELECT *, (sum(changes::INTEGER) OVER (PARTITION BY driver_id ORDER BY start, booking_id))::BIGINT AS version
    FROM marked
)
SELECT
    driver_id,
    version,
    vehicle_type,
    min(start) AS valid_from,
    lead(min(start)) OVER (PARTITION BY driver_id ORDER BY version) AS valid_to,
    count(*) AS rides
FROM numbered
GROUP BY driver_id, version, vehicle_type
