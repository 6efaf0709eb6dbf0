SELECT booking_id, min(flight_id) AS flight_id, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
       min(price) AS min_price, max(price) AS max_price
FROM booking GROUP BY booking_id HAVING count(DISTINCT price) >= 2
