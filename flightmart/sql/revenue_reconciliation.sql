-- with: demo_state
, s AS (
    SELECT src.d, count(*) AS flights, coalesce(sum(b.n), 0) AS bookings, coalesce(sum(b.cents), 0) AS cents
    FROM src LEFT JOIN bagg b ON b.flight_id = src.flight_id GROUP BY src.d
),
w AS (
    SELECT CAST(dfl.departure AS DATE) AS d, count(*) AS flights, coalesce(sum(b.n), 0) AS bookings, coalesce(sum(b.cents), 0) AS cents
    FROM dfl LEFT JOIN bagg b ON b.flight_id = dfl.flight_id GROUP BY 1
)
SELECT s.d AS departure_date, CAST(s.flights AS BIGINT) AS source_flights, CAST(coalesce(w.flights, 0) AS BIGINT) AS dw_flights,
       CAST(s.bookings AS BIGINT) AS source_bookings, CAST(coalesce(w.bookings, 0) AS BIGINT) AS dw_bookings,
       CAST(CAST(s.cents AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS source_revenue,
       CAST(CAST(coalesce(w.cents, 0) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS dw_revenue
FROM s LEFT JOIN w ON w.d = s.d
