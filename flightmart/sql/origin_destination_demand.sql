-- with: full_load
, flown AS (
    SELECT DISTINCT b.passenger_id, fl.flight_id, fl.from_airport_id, fl.to_airport_id, fl.departure_datetime, fl.arrival_datetime
    FROM booking b JOIN fl ON fl.flight_id = b.flight_id
),
compared AS (
    SELECT *, coalesce(lag(to_airport_id) OVER w = from_airport_id
                       AND departure_datetime BETWEEN lag(arrival_datetime) OVER w AND lag(arrival_datetime) OVER w + INTERVAL 24 HOUR, false) AS goes_on
    FROM flown WINDOW w AS (PARTITION BY passenger_id ORDER BY departure_datetime, flight_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY passenger_id ORDER BY departure_datetime, flight_id ROWS UNBOUNDED PRECEDING) AS journey
    FROM compared
),
journeys AS (
    SELECT passenger_id, journey, arg_min(from_airport_id, (departure_datetime, flight_id)) AS from_airport_id,
           arg_max(to_airport_id, (departure_datetime, flight_id)) AS to_airport_id, count(*) AS flights
    FROM numbered GROUP BY passenger_id, journey
)
SELECT from_airport_id, to_airport_id, count(*) AS journeys, count(*) FILTER (flights = 1) AS direct_journeys,
       count(DISTINCT passenger_id) AS travellers
FROM journeys GROUP BY from_airport_id, to_airport_id
