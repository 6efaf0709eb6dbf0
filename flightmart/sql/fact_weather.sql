-- with: full_load
SELECT DISTINCT CAST(strftime(w.log_date, '%Y%m%d') AS INTEGER) AS date_key, w."time" AS weather_time, w.station,
       w."temp" AS temperature, w.humidity, w.airpressure, w.wind, w.weather, w.winddirection
FROM weatherdata w, span s WHERE w.log_date BETWEEN s.lo AND s.hi
