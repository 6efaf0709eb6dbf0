-- with: full_load
SELECT CAST(floor(average_price / 25) * 25 AS BIGINT) AS price_range_start,
       CAST(floor(average_price / 25) * 25 + 24 AS BIGINT) AS price_range_end,
       CAST(CAST(floor(average_price / 25) * 25 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(average_price / 25) * 25 + 24 AS BIGINT) AS VARCHAR) AS price_range_label,
       CAST(count(*) AS BIGINT) AS flights, CAST(sum(booking_count) AS DOUBLE) AS bookings,
       CAST(sum(revenue_cents) AS DOUBLE) / 100 AS revenue
FROM fb GROUP BY 1, 2, 3
