-- The date dimension of 2024.
SELECT
    strftime(date, '%Y%m%d')::INTEGER AS date_key,
    date,
    year(date)::INTEGER AS year,
    quarter(date)::INTEGER AS quarter,
    month(date)::INTEGER AS month,
    monthname(date) AS month_name,
    day(date)::INTEGER AS day_of_month,
    (dayofweek(date) + 1)::INTEGER AS day_of_week,
    dayname(date) AS day_name,
    weekofyear(date)::INTEGER AS week_number
FROM (SELECT DATE '2024-01-01' + range::INTEGER AS date FROM range(366))
