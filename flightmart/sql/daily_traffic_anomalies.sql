-- with: full_load
, t AS (SELECT airport_id, strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE AS d, departure_flights FROM tr),
s AS (SELECT airport_id, min(d) AS lo, max(d) AS hi, count(*) AS n FROM t GROUP BY airport_id HAVING count(*) >= 7),
spine AS (SELECT s.airport_id, CAST(g.d AS DATE) AS d FROM s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)),
filled AS (SELECT spine.airport_id, spine.d, coalesce(t.departure_flights, 0) AS dep FROM spine LEFT JOIN t USING (airport_id, d)),
stats AS (SELECT airport_id, avg(dep) AS m, stddev_pop(dep) AS sd FROM filled GROUP BY airport_id)
SELECT f.airport_id, f.d AS traffic_date, CAST(f.dep AS BIGINT) AS departures, s.m AS mean_departures, s.sd AS stddev_departures,
       (f.dep - s.m) / s.sd AS z_score
FROM filled f JOIN stats s USING (airport_id) WHERE s.sd > 0 AND abs(f.dep - s.m) > 3 * s.sd
