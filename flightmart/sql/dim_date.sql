WITH days AS (
    SELECT CAST(unnest(generate_series(min(CAST(departure AS DATE)), greatest(max(CAST(departure AS DATE)), max(CAST(arrival AS DATE))), INTERVAL 1 DAY)) AS DATE) AS d
    FROM flight
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
       CAST(day(d) AS INTEGER) AS day_of_month, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, dayname(d) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM days
