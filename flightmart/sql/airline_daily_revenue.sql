-- with: full_load
SELECT fm.airline_id, l.airline_name, CAST(fm.departure_datetime AS DATE) AS departure_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(sum(fm.bookings) AS BIGINT) AS bookings, CAST(CAST(sum(fm.cents) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS revenue
FROM fm LEFT JOIN dl l ON l.airline_id = fm.airline_id
GROUP BY fm.airline_id, l.airline_name, CAST(fm.departure_datetime AS DATE)
