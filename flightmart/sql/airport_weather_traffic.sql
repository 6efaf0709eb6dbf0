-- with: full_load
, readings AS (
    SELECT s.airport_id, w.log_date, w.temp, w.wind, lower(trim(w.weather)) AS text
    FROM (SELECT DISTINCT * FROM weatherdata) w JOIN weather_station s ON s.station = w.station
    WHERE s.airport_id IS NOT NULL
),
days AS (
    SELECT airport_id, log_date, count(*) AS readings, avg(CAST(temp AS DOUBLE)) AS mean_temperature, max(wind) AS max_wind
    FROM readings GROUP BY airport_id, log_date
),
texts AS (
    SELECT airport_id, log_date, text FROM readings WHERE text IS NOT NULL GROUP BY airport_id, log_date, text
    QUALIFY row_number() OVER (PARTITION BY airport_id, log_date ORDER BY count(*) DESC, text) = 1
)
SELECT CAST(strptime(CAST(tr.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS traffic_date, tr.airport_id,
       tr.departure_flights, tr.arrival_flights, coalesce(d.readings, 0) AS readings, d.mean_temperature, d.max_wind,
       t.text AS main_weather
FROM tr
LEFT JOIN days d ON d.airport_id = tr.airport_id AND strftime(d.log_date, '%Y%m%d') = CAST(tr.date_key AS VARCHAR)
LEFT JOIN texts t ON t.airport_id = d.airport_id AND t.log_date = d.log_date
WHERE tr.airport_id IN (SELECT airport_id FROM weather_station WHERE airport_id IS NOT NULL)
