-- Every message with its payload as text, and as doc if that is a JSON object.
SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
FROM (SELECT log_partition, log_offset, log_time, decode(value) AS payload FROM ride_log)
