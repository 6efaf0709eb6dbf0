-- with: full_load
SELECT p.type_id, max(p.type_identifier) AS type_identifier, CAST(count(DISTINCT fl.airplane_id) AS BIGINT) AS airplanes,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(fl.duration_minutes) AS BIGINT) AS flight_minutes,
       CAST(sum(fl.capacity) AS BIGINT) AS seats
FROM fl JOIN dp p ON p.airplane_id = fl.airplane_id GROUP BY p.type_id
