-- with: full_load
, c AS (SELECT airline_id, from_airport_id, count(*) AS n FROM fl GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY airline_id) AS total,
             row_number() OVER (PARTITION BY airline_id ORDER BY n DESC, from_airport_id) AS rk FROM c)
SELECT airline_id, from_airport_id AS hub_airport_id, CAST(n AS BIGINT) AS hub_departures, CAST(total AS BIGINT) AS total_departures,
       CAST((20000 * n + total) // (2 * total) AS DOUBLE) / 100 AS hub_share_pct
FROM r WHERE rk = 1
