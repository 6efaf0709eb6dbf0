-- with: full_load
SELECT b.passenger_id, CAST(sum(b.price) AS DECIMAL(28,2)) AS spend, CAST(count(*) AS BIGINT) AS bookings,
       CAST(count(DISTINCT b.flight_id) AS BIGINT) AS flights
FROM booking b WHERE b.flight_id IN (SELECT flight_id FROM fl)
GROUP BY b.passenger_id ORDER BY spend DESC, b.passenger_id LIMIT 100
