-- with: full_load
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fl) AS fact_flights,
       (SELECT CAST(sum(departure_flights) AS BIGINT) FROM tr) AS departure_flights,
       (SELECT CAST(sum(arrival_flights) AS BIGINT) FROM tr) AS arrival_flights,
       (SELECT CAST(sum(booking_count) AS BIGINT) FROM fb) AS fact_bookings,
       (SELECT CAST(sum(departure_bookings) AS BIGINT) FROM tr) AS departure_bookings,
       (SELECT CAST(sum(arrival_bookings) AS BIGINT) FROM tr) AS arrival_bookings,
       (SELECT CAST(sum(total_revenue) AS DECIMAL(28,2)) FROM fb) AS fact_revenue,
       (SELECT CAST(sum(departure_revenue) AS DECIMAL(28,2)) FROM tr) AS departure_revenue,
       (SELECT CAST(sum(arrival_revenue) AS DECIMAL(28,2)) FROM tr) AS arrival_revenue
