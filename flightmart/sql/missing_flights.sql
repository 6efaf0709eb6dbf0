-- with: demo_state
SELECT CAST(count(DISTINCT flight_id) AS BIGINT) AS missing_flights_in_loaded_window
FROM src WHERE flight_id NOT IN (SELECT flight_id FROM dfl)
