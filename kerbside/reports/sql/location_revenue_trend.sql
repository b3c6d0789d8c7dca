-- Each location's day against its own earlier days.
WITH daily AS (
    SELECT pickup_location_key, date, count(*) AS rides, coalesce(sum(booking_value), 0) AS revenue
    FROM $dated_facts
    WHERE booking_status = 'Completed' AND date IS NOT NULL AND pickup_location_key IS NOT NULL
    GROUP BY ALL
),
weeks AS (
    SELECT
        today.*,
        sum(earlier.revenue) FILTER (today.date - earlier.date < 7) AS revenue_7d,
        coalesce(sum(earlier.revenue) FILTER (today.date - earlier.date >= 7), 0) AS previous_7d
    FROM daily AS today
    JOIN daily AS earlier
        ON earlier.pickup_location_key = today.pickup_location_key AND today.date - earlier.date BETWEEN 0 AND 13
    GROUP BY ALL
)
SELECT *, revenue_7d / nullif(previous_7d, 0) AS week_ratio FROM weeks
