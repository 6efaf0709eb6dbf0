-- Flights and booking measures after an initial month and three daily refreshes.
WITH
mark AS (
    SELECT min(CAST(departure AS DATE)) AS lo,
           CAST(min(CAST(departure AS DATE)) + INTERVAL 1 MONTH - INTERVAL 1 DAY + INTERVAL 3 DAY AS DATE) AS last_loaded
    FROM flight
),
dfl AS (
    SELECT DISTINCT f.*
    FROM flight f
    JOIN airline l ON l.airline_id = f.airline_id
    JOIN airplane p ON p.airplane_id = f.airplane_id
    JOIN airport o ON o.airport_id = f."from"
    JOIN airport d ON d.airport_id = f."to"
    WHERE CAST(f.departure AS DATE) <= (SELECT last_loaded FROM mark)
      AND CAST(f.arrival AS DATE) >= (SELECT lo FROM mark)
),
bagg AS (
    SELECT flight_id, count(*) AS n, CAST(sum(CAST(price * 100 AS BIGINT)) AS BIGINT) AS cents FROM booking GROUP BY flight_id
),
src AS (
    SELECT DISTINCT flight_id, CAST(departure AS DATE) AS d FROM flight WHERE CAST(departure AS DATE) <= (SELECT last_loaded FROM mark)
)
