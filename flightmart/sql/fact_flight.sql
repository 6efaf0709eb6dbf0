-- with: full_load
SELECT flight_id, flightno, departure_date_key, arrival_date_key, airline_id, airplane_id, from_airport_id, to_airport_id,
       departure_datetime, arrival_datetime, duration_minutes, capacity, flight_count FROM fl
