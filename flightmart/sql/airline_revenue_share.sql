-- with: full_load
, g AS (
    SELECT l.airline_name, l.iata AS airline_iata, sum(fb.revenue_cents) AS cents
    FROM fl JOIN fb ON fb.flight_id = fl.flight_id JOIN dl l ON l.airline_id = fl.airline_id
    GROUP BY l.airline_name, l.iata
),
top AS (
    SELECT * FROM g WHERE cents IS NOT NULL
    ORDER BY cents DESC, airline_name ASC NULLS LAST, airline_iata ASC NULLS LAST LIMIT 10
)
SELECT airline_name, airline_iata, CAST(CAST(cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS revenue,
       CAST((20000 * cents + sum(cents) OVER ()) // (2 * sum(cents) OVER ()) AS DOUBLE) / 100 AS revenue_share_pct
FROM top
