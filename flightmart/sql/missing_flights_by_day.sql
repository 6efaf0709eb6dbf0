-- with: demo_state
SELECT d AS missing_departure_date, CAST(count(DISTINCT flight_id) AS BIGINT) AS missing_flights
FROM src WHERE flight_id NOT IN (SELECT flight_id FROM dfl) GROUP BY d ORDER BY d
