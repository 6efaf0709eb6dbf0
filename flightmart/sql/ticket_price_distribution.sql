-- with: full_load
SELECT CAST(floor(b.price / 25) * 25 AS BIGINT) AS price_range_start, CAST(floor(b.price / 25) * 25 + 24 AS BIGINT) AS price_range_end,
       CAST(CAST(floor(b.price / 25) * 25 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(b.price / 25) * 25 + 24 AS BIGINT) AS VARCHAR) AS price_range_label,
       CAST(count(*) AS BIGINT) AS bookings, CAST(sum(b.price) AS DECIMAL(28,2)) AS revenue
FROM booking b WHERE b.flight_id IN (SELECT flight_id FROM fl)
GROUP BY 1, 2, 3
