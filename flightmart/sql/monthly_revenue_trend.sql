-- with: full_load
, g AS (
    SELECT year(fl.departure_datetime) AS year, month(fl.departure_datetime) AS month,
           strftime(fl.departure_datetime, '%B') AS month_name, min(CAST(fl.departure_datetime AS DATE)) AS month_start_date,
           count(*) AS flights, sum(fb.booking_count) AS bookings, sum(fb.revenue_cents) AS cents,
           sum(fl.duration_minutes) AS minutes
    FROM fl JOIN fb ON fb.flight_id = fl.flight_id
    GROUP BY ALL
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, month_name, month_start_date,
       CAST(flights AS BIGINT) AS flights, CAST(bookings AS DOUBLE) AS bookings, CAST(cents AS DOUBLE) / 100 AS revenue,
       CAST((2 * cents + bookings) // (2 * bookings) AS DOUBLE) / 100 AS revenue_per_booking,
       CAST(sign(minutes) * ((200 * abs(minutes) + flights) // (2 * flights)) AS DOUBLE) / 100 AS avg_duration_minutes
FROM g ORDER BY year, month
