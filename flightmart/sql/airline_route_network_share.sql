-- with: full_load
, c AS (SELECT from_airport_id, to_airport_id, airline_id, count(*) AS n FROM fl GROUP BY ALL),
t AS (SELECT from_airport_id, to_airport_id, count(*) AS total FROM fl GROUP BY ALL)
SELECT from_airport_id, to_airport_id, airline_id, CAST(n AS BIGINT) AS flights, CAST(total AS BIGINT) AS route_flights,
       CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS share_pct,
       CAST(1 + (SELECT count(*) FROM c o WHERE o.from_airport_id = c.from_airport_id AND o.to_airport_id = c.to_airport_id AND o.n > c.n) AS INTEGER) AS airline_rank
FROM c JOIN t USING (from_airport_id, to_airport_id)
