-- Rows and keys of the eight tables after one run on an empty lake.
WITH bronze_rides AS $bronze_replay,
silver AS $silver_first_load
FROM $table_profile
UNION ALL
SELECT 'bronze', count(*), count(DISTINCT booking_id), count(*) - count(booking_id) FROM bronze_rides
