SELECT flight_id, upper(trim(seat)) AS seat, count(DISTINCT booking_id) AS bookings, count(DISTINCT passenger_id) AS passengers
FROM booking WHERE trim(seat) <> ''
GROUP BY flight_id, upper(trim(seat)) HAVING count(DISTINCT booking_id) >= 2
