-- with: demo_state
SELECT CAST(count(DISTINCT flight_id) AS BIGINT) AS source_flights_loaded_window FROM src
