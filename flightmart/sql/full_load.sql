-- Dimensions and facts of one load from the earliest to the latest departure date.
WITH
span AS (
    SELECT min(CAST(departure AS DATE)) AS lo, max(CAST(departure AS DATE)) AS hi FROM flight
),
da AS (
    SELECT row_number() OVER (ORDER BY a.airport_id) AS airport_key,
           a.airport_id, a.iata, a.icao, a.name AS airport_name, g.city, g.country, g.latitude, g.longitude,
           coalesce(a.iata, a.icao) || ' - ' || a.name AS airport_label
    FROM airport a LEFT JOIN airport_geo g ON g.airport_id = a.airport_id
),
dl AS (
    SELECT row_number() OVER (ORDER BY l.airline_id) AS airline_key,
           l.airline_id, l.iata, l.airlinename AS airline_name, l.base_airport AS base_airport_id,
           b.airport_label AS base_airport_label
    FROM airline l LEFT JOIN da b ON b.airport_id = l.base_airport
),
dp AS (
    SELECT row_number() OVER (ORDER BY p.airplane_id) AS airplane_key,
           p.airplane_id, p.capacity, p.type_id, t.identifier AS type_identifier, t.description AS type_description,
           p.airline_id, l.airlinename AS airline_name
    FROM airplane p
    LEFT JOIN airplane_type t ON t.type_id = p.type_id
    LEFT JOIN airline l ON l.airline_id = p.airline_id
),
pairs AS (
    SELECT DISTINCT "from" AS from_airport_id, "to" AS to_airport_id FROM flight
),
dr AS (
    SELECT row_number() OVER (ORDER BY p.from_airport_id, p.to_airport_id) AS route_key,
           p.from_airport_id, p.to_airport_id, o.airport_label AS from_airport_label, d.airport_label AS to_airport_label,
           o.city AS from_city, o.country AS from_country, d.city AS to_city, d.country AS to_country,
           o.airport_label || ' -> ' || d.airport_label AS route_label
    FROM pairs p
    JOIN da o ON o.airport_id = p.from_airport_id
    JOIN da d ON d.airport_id = p.to_airport_id
),
fl AS (
    SELECT f.flight_id, f.flightno,
           CAST(strftime(f.departure, '%Y%m%d') AS INTEGER) AS departure_date_key,
           CAST(strftime(f.arrival, '%Y%m%d') AS INTEGER) AS arrival_date_key,
           f.airline_id, f.airplane_id, f."from" AS from_airport_id, f."to" AS to_airport_id,
           f.departure AS departure_datetime, f.arrival AS arrival_datetime,
           CAST(trunc((epoch_us(f.arrival) - epoch_us(f.departure)) / 60000000.0) AS INTEGER) AS duration_minutes,
           p.capacity, 1 AS flight_count
    FROM (SELECT DISTINCT * FROM flight) f
    JOIN airline l ON l.airline_id = f.airline_id
    JOIN airplane p ON p.airplane_id = f.airplane_id
    JOIN airport o ON o.airport_id = f."from"
    JOIN airport d ON d.airport_id = f."to"
    WHERE CAST(f.arrival AS DATE) >= (SELECT lo FROM span)
),
bagg AS (
    SELECT flight_id, count(*) AS n, count(seat) AS seats, CAST(sum(CAST(price * 100 AS BIGINT)) AS BIGINT) AS cents,
           min(price) AS min_price, max(price) AS max_price
    FROM booking GROUP BY flight_id
),
fb AS (
    SELECT fl.flight_id, fl.departure_date_key, fl.airline_id,
           CAST(b.n AS BIGINT) AS booking_count, CAST(b.seats AS BIGINT) AS booked_seat_count,
           CAST(CAST(b.cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS total_revenue,
           CAST(CAST((2 * b.cents + b.n) // (2 * b.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS average_price,
           b.min_price, b.max_price, b.cents AS revenue_cents
    FROM fl JOIN bagg b ON b.flight_id = fl.flight_id
),
fm AS (
    SELECT fl.*, coalesce(fb.booking_count, 0) AS bookings, coalesce(fb.revenue_cents, 0) AS cents,
           coalesce(fb.total_revenue, 0) AS revenue, fb.flight_id IS NOT NULL AS booked
    FROM fl LEFT JOIN fb ON fb.flight_id = fl.flight_id
),
legs AS (
    SELECT departure_date_key AS date_key, from_airport_id AS airport_id, 1 AS df, 0 AS af, bookings AS db, 0 AS ab,
           cents AS dc, 0 AS ac FROM fm
    UNION ALL
    SELECT arrival_date_key, to_airport_id, 0, 1, 0, bookings, 0, cents FROM fm
),
tr AS (
    SELECT date_key, airport_id,
           CAST(sum(df) AS BIGINT) AS departure_flights, CAST(sum(af) AS BIGINT) AS arrival_flights,
           CAST(sum(db) AS BIGINT) AS departure_bookings, CAST(sum(ab) AS BIGINT) AS arrival_bookings,
           CAST(CAST(sum(dc) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS departure_revenue,
           CAST(CAST(sum(ac) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS arrival_revenue,
           CAST(sum(dc) AS BIGINT) AS dep_cents, CAST(sum(ac) AS BIGINT) AS arr_cents
    FROM legs GROUP BY date_key, airport_id
)
