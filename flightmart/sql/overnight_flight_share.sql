-- with: full_load
, g AS (SELECT CAST(departure_datetime AS DATE) AS departure_date, count(*) AS flights,
               count(*) FILTER (WHERE arrival_date_key > departure_date_key) AS overnight FROM fl GROUP BY 1)
SELECT departure_date, CAST(flights AS BIGINT) AS flights, CAST(overnight AS BIGINT) AS overnight_flights,
       CAST((20000 * overnight + flights) // (2 * flights) AS DOUBLE) / 100 AS overnight_pct
FROM g
