-- Booking ids by the layers that have them.
WITH sightings AS (
    SELECT trim(booking_id, ' ') AS id, 'log' AS layer FROM $text_messages
    UNION ALL SELECT trim(booking_id, ' '), 'bronze' FROM bronze_rides
    UNION ALL SELECT booking_id, 'silver' FROM silver_rides
    UNION ALL SELECT booking_id, 'gold' FROM gold_rides
),
ids AS (
    SELECT
        id,
        bool_or(layer = 'log') AS in_log,
        bool_or(layer = 'bronze') AS in_bronze,
        bool_or(layer = 'silver') AS in_silver,
        bool_or(layer = 'gold') AS in_gold,
        count(*) FILTER (layer IN ('log', 'bronze')) AS raw
    FROM sightings
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT
    in_log, in_bronze, in_silver, in_gold,
    count(*) AS bookings,
    sum(raw)::BIGINT AS raw_rows,
    min(id) AS first_booking_id
FROM ids
GROUP BY ALL
