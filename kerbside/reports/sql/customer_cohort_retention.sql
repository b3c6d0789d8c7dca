-- Completed rides by the customer's first month and the months since.
WITH rides AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM $dated_facts
    WHERE booking_status = 'Completed' AND date IS NOT NULL AND customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM rides GROUP BY cohort_month)
SELECT
    cohort_month,
    month - cohort_month AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    count(*) AS rides,
    active_customers / cohort_size AS retention
FROM rides
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
