-- Silver after a load of the log, with the smallest value that each booking's messages have in three more fields.
WITH silver AS (WITH bronze_rides AS (FROM $bronze_replay) FROM $silver_incremental_load),
sent AS (
    SELECT
        trim(doc ->> 'Booking_ID', ' ') AS booking_id,
        min(trim(doc ->> 'App_Version', ' ')) AS app_version,
        min(trim(doc ->> 'Shared', ' ')) AS shared,
        min(trim(doc ->> 'Stops', ' ')) AS stops
    FROM $log_objects
    GROUP BY ALL
)
SELECT * EXCLUDE (is_new) FROM silver LEFT JOIN sent USING (booking_id)
