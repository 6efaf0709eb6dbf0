-- with: full_load
, made AS (
    SELECT booking_id, CAST(min(recorded_at) AS DATE) AS made_on FROM booking_event GROUP BY booking_id
)
SELECT fl.flight_id, CAST(date_diff('day', made_on, CAST(departure_datetime AS DATE)) AS INTEGER) AS days_before_departure,
       count(DISTINCT b.booking_id) AS bookings
FROM fl JOIN booking b ON b.flight_id = fl.flight_id LEFT JOIN made m ON m.booking_id = b.booking_id
GROUP BY ALL
