-- with: full_load
SELECT CAST(airport_key AS INTEGER) AS airport_key, airport_id, iata, icao, airport_name, city, country, latitude, longitude, airport_label FROM da
