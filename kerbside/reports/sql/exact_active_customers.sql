-- The true numbers behind the estimates of active customers.
SELECT
    days.date,
    count(customer_id) FILTER (rides.date = days.date) AS rides,
    count(DISTINCT customer_id) FILTER (rides.date = days.date) AS customers_1d,
    count(DISTINCT customer_id) FILTER (rides.date > days.date - 7) AS customers_7d,
    count(DISTINCT customer_id) AS customers_28d
FROM $calendar_days AS days
LEFT JOIN $dated_facts AS rides ON rides.date BETWEEN days.date - 27 AND days.date
GROUP BY days.date
