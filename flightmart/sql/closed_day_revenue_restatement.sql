-- with: full_load
, closes AS (
    SELECT DISTINCT fl.flight_id, CAST(departure_datetime AS DATE) AS departure_date, b.booking_id,
           CAST(CAST(departure_datetime AS DATE) AS TIMESTAMP) + INTERVAL 27 HOUR AS closed_at
    FROM fl LEFT JOIN booking b ON b.flight_id = fl.flight_id
),
priced AS (
    SELECT c.flight_id, c.departure_date, c.booking_id, arg_max(e.price, e.recorded_at) AS now_price,
           arg_max(e.price, e.recorded_at) FILTER (e.recorded_at <= c.closed_at) AS at_close,
           count(e.booking_id) AS events
    FROM closes c LEFT JOIN booking_event e ON e.booking_id = c.booking_id
    GROUP BY c.flight_id, c.departure_date, c.booking_id
)
SELECT departure_date,
       count(*) FILTER (at_close IS NOT NULL) AS bookings_at_close,
       CAST(coalesce(sum(at_close), 0) AS DECIMAL(28,2)) AS revenue_at_close,
       count(*) FILTER (events > 0 AND at_close IS NULL) AS late_bookings,
       count(*) FILTER (at_close <> now_price) AS repriced_bookings,
       CAST(coalesce(sum(now_price), 0) AS DECIMAL(28,2)) AS revenue_now
FROM priced GROUP BY departure_date
