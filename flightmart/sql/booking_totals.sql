-- with: demo_state
SELECT CAST(count(*) AS BIGINT) AS dw_booking_flight_rows, CAST(sum(b.n) AS BIGINT) AS dw_total_bookings,
       CAST(CAST(sum(b.cents) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(28,2)) AS dw_total_revenue
FROM dfl JOIN bagg b ON b.flight_id = dfl.flight_id
