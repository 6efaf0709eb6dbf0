-- with: full_load
, g AS (
    SELECT a.airport_label, a.airport_name, a.city, a.country, a.iata, a.latitude, a.longitude,
           CAST(sum(t.departure_flights) AS BIGINT) AS departure_flights, CAST(sum(t.arrival_flights) AS BIGINT) AS arrival_flights,
           CAST(sum(t.departure_bookings + t.arrival_bookings) AS BIGINT) AS total_bookings,
           sum(t.dep_cents + t.arr_cents) AS cents
    FROM tr t JOIN da a ON a.airport_id = t.airport_id
    WHERE a.latitude IS NOT NULL AND a.longitude IS NOT NULL
    GROUP BY ALL
)
SELECT airport_label, airport_name, city, country, iata, latitude, longitude, departure_flights, arrival_flights,
       departure_flights + arrival_flights AS total_flights, total_bookings,
       CAST(CAST(cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS total_revenue
FROM g WHERE cents > 0
ORDER BY cents DESC, airport_label ASC NULLS LAST, airport_name ASC NULLS LAST, city ASC NULLS LAST,
         country ASC NULLS LAST, iata ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST
LIMIT 20
