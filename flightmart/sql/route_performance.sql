-- with: full_load
, g AS (
    SELECT from_airport_id, to_airport_id, count(*) AS flights, count(*) FILTER (WHERE booked) AS booked_flights,
           sum(bookings) AS bookings, sum(cents) AS cents, sum(capacity) AS seats
    FROM fm GROUP BY from_airport_id, to_airport_id
)
SELECT g.from_airport_id, g.to_airport_id, r.route_label, CAST(flights AS BIGINT) AS flights,
       CAST(booked_flights AS BIGINT) AS booked_flights, CAST(bookings AS BIGINT) AS bookings,
       CAST(CAST(cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS revenue, CAST(seats AS BIGINT) AS seats,
       CASE WHEN seats = 0 THEN NULL ELSE CAST((20000 * bookings + seats) // (2 * seats) AS DOUBLE) / 100 END AS load_factor_pct
FROM g LEFT JOIN dr r ON r.from_airport_id = g.from_airport_id AND r.to_airport_id = g.to_airport_id
