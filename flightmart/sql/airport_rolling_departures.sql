-- with: full_load
, t AS (SELECT airport_id, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d, departure_flights FROM tr)
SELECT a.airport_id, a.d AS traffic_date, a.departure_flights AS departures,
       CAST((SELECT sum(b.departure_flights) FROM t b WHERE b.airport_id = a.airport_id AND b.d BETWEEN a.d - 6 AND a.d) AS BIGINT) AS departures_7d
FROM t a WHERE a.departure_flights > 0
