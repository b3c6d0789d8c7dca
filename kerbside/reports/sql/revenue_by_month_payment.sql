-- Completed rides per month and payment method.
WITH named AS (
    SELECT
        *,
        (SELECT min(payment_method) FROM gold_payments AS p WHERE p.payment_key = rides.payment_key) AS payment_method
    FROM $dated_facts AS rides
    WHERE booking_status = 'Completed'
)
SELECT
    month,
    month_name,
    payment_method,
    count(*) AS rides,
    sum(booking_value) AS revenue,
    avg(booking_value) AS avg_value,
    revenue / nullif(sum(revenue) OVER (PARTITION BY month), 0) AS revenue_share
FROM named
GROUP BY month, month_name, payment_method
