-- with: full_load
, legs_flown AS (
    SELECT airplane_id, flight_id, arrival_datetime, to_airport_id, lead(flight_id) OVER plan AS next_flight_id,
           lead(departure_datetime) OVER plan AS next_departure, lead(from_airport_id) OVER plan AS next_from
    FROM fl WINDOW plan AS (PARTITION BY airplane_id ORDER BY departure_datetime, flight_id)
)
SELECT airplane_id, flight_id, next_flight_id,
       CAST(trunc((epoch_us(next_departure) - epoch_us(arrival_datetime)) / 60000000.0) AS BIGINT) AS ground_minutes,
       next_departure < arrival_datetime AS overlaps, next_from <> to_airport_id AS elsewhere
FROM legs_flown WHERE next_departure < arrival_datetime OR next_from <> to_airport_id
