WITH steps AS (
    SELECT booking_id, recorded_at, price, lag(price) OVER (PARTITION BY booking_id ORDER BY recorded_at) AS before
    FROM (SELECT DISTINCT * FROM booking_event)
),
history AS (
    SELECT booking_id, min(recorded_at) AS booked_at, arg_max(price, recorded_at) AS price,
           count(*) FILTER (price <> before) AS changes
    FROM steps GROUP BY booking_id
)
SELECT b.booking_id, min(b.flight_id) AS flight_id, min(b.passenger_id) AS passenger_id, min(b.seat) AS seat,
       coalesce(any_value(h.price), max(b.price)) AS price, any_value(h.booked_at) AS booked_at,
       coalesce(any_value(h.changes), 0) AS price_changes
FROM booking b LEFT JOIN history h ON h.booking_id = b.booking_id
GROUP BY b.booking_id
