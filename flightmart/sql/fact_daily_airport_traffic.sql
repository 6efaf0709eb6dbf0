-- with: full_load
SELECT date_key, airport_id, departure_flights, arrival_flights, departure_bookings, arrival_bookings, departure_revenue, arrival_revenue FROM tr
