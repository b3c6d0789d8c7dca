-- One row per year, month and day.
SELECT
    year,
    month,
    day,
    count(*) AS rides,
    sum(booking_value) AS total_value,
    count(*) OVER (PARTITION BY month, day) > 1 AS shared_before
FROM silver_rides
GROUP BY year, month, day
