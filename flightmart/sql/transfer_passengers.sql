-- with: full_load
, flown AS (
    SELECT DISTINCT b.passenger_id, fl.flight_id, fl.from_airport_id, fl.to_airport_id, fl.departure_datetime, fl.arrival_datetime
    FROM booking b JOIN fl ON fl.flight_id = b.flight_id
),
onward AS (
    SELECT to_airport_id, arrival_datetime, lead(from_airport_id) OVER later AS next_from, lead(departure_datetime) OVER later AS next_departure
    FROM flown WINDOW later AS (PARTITION BY passenger_id ORDER BY departure_datetime, flight_id)
),
counts AS (
    SELECT to_airport_id AS airport_id, count(*) AS arriving,
           count(*) FILTER (next_from = to_airport_id AND next_departure BETWEEN arrival_datetime AND arrival_datetime + INTERVAL 24 HOUR) AS moving
    FROM onward GROUP BY to_airport_id
)
SELECT airport_id, arriving AS arriving_passengers, moving AS transfer_passengers,
       ((20000 * moving + arriving) // (2 * arriving)) / 100.0 AS transfer_pct
FROM counts
