SELECT flight_id, CAST(count(*) AS BIGINT) AS bookings_estimate, 100.0 * count(*) / (SELECT count(*) FROM booking) AS share_pct
FROM booking GROUP BY flight_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM booking)
