-- with: full_load
, readings AS (
    SELECT DISTINCT s.airport_id, CAST(w.station AS BIGINT) AS station, w.log_date + CAST(w.time AS TIME) AS reading_at,
           w.temp AS temperature, w.wind, w.weather
    FROM weatherdata w JOIN weather_station s ON s.station = w.station
)
SELECT fl.flight_id, fl.from_airport_id AS airport_id, fl.departure_datetime,
       r.station, r.reading_at, r.temperature, r.wind, r.weather
FROM fl LEFT JOIN readings r
  ON r.airport_id = fl.from_airport_id
 AND r.reading_at BETWEEN fl.departure_datetime - INTERVAL 3 HOUR AND fl.departure_datetime
QUALIFY row_number() OVER (PARTITION BY fl.flight_id ORDER BY r.reading_at DESC NULLS LAST, r.station) = 1
