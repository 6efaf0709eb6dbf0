-- with: full_load
, g AS (
    SELECT l.airline_name, l.iata AS airline_iata, count(*) AS flights, sum(fb.booking_count) AS bookings,
           sum(fb.revenue_cents) AS cents, sum(fl.duration_minutes) AS minutes, sum(fl.capacity) AS seats
    FROM fl JOIN fb ON fb.flight_id = fl.flight_id JOIN dl l ON l.airline_id = fl.airline_id
    GROUP BY l.airline_name, l.iata
)
SELECT airline_name, airline_iata, CAST(flights AS BIGINT) AS flights, CAST(bookings AS DOUBLE) AS bookings,
       CAST(cents AS DOUBLE) / 100 AS revenue,
       CASE WHEN bookings = 0 THEN NULL ELSE CAST((2 * cents + bookings) // (2 * bookings) AS DOUBLE) / 100 END AS revenue_per_booking,
       CAST(sign(minutes) * ((200 * abs(minutes) + flights) // (2 * flights)) AS DOUBLE) / 100 AS avg_duration_minutes,
       CASE WHEN seats = 0 THEN NULL ELSE CAST((20000 * bookings + seats) // (2 * seats) AS DOUBLE) / 100 END AS estimated_load_factor_pct
FROM g WHERE cents IS NOT NULL
ORDER BY cents DESC, airline_name ASC NULLS LAST, airline_iata ASC NULLS LAST
LIMIT 10
