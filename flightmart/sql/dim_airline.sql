-- with: full_load
SELECT CAST(airline_key AS INTEGER) AS airline_key, airline_id, iata, airline_name, base_airport_id, base_airport_label FROM dl
