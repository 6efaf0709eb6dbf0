-- with: full_load
, g AS (
    SELECT a.country, sum(t.departure_flights) AS dep, sum(t.arrival_flights) AS arr,
           sum(t.departure_bookings + t.arrival_bookings) AS bookings, sum(t.dep_cents + t.arr_cents) AS cents
    FROM tr t JOIN da a ON a.airport_id = t.airport_id
    WHERE a.country IS NOT NULL
    GROUP BY a.country
)
SELECT country, CAST(dep AS DOUBLE) AS departure_flights, CAST(arr AS DOUBLE) AS arrival_flights,
       CAST(dep + arr AS DOUBLE) AS total_flights, CAST(bookings AS DOUBLE) AS total_bookings,
       CAST(cents AS DOUBLE) / 100 AS total_revenue
FROM g ORDER BY cents DESC, country ASC LIMIT 10
