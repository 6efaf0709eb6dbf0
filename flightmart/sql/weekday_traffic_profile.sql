-- with: full_load
SELECT CAST(dayofweek(departure_datetime) + 1 AS INTEGER) AS day_of_week, strftime(departure_datetime, '%A') AS day_name,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(bookings) AS BIGINT) AS bookings,
       CAST(CAST(sum(cents) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS revenue,
       CAST(count(DISTINCT CAST(departure_datetime AS DATE)) AS BIGINT) AS operating_days,
       count(*) / count(DISTINCT CAST(departure_datetime AS DATE)) AS avg_flights_per_day
FROM fm GROUP BY 1, 2
