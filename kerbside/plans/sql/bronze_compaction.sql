-- Each different bronze row once.
SELECT *, count(*) AS copies FROM bronze_rides GROUP BY ALL
