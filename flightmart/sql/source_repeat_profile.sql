WITH fv AS (SELECT flight_id, count(*) AS c FROM flight GROUP BY ALL),
fk AS (SELECT flight_id, count(*) AS r FROM flight GROUP BY flight_id),
fd AS (SELECT flight_id, count(*) AS v FROM (SELECT DISTINCT * FROM flight) GROUP BY flight_id),
bk AS (SELECT booking_id, count(*) AS r FROM booking GROUP BY booking_id),
bd AS (SELECT booking_id, count(*) AS v FROM (SELECT DISTINCT * FROM booking) GROUP BY booking_id),
wk AS (SELECT log_date, "time", station, count(*) AS r FROM weatherdata GROUP BY ALL),
wd AS (SELECT log_date, "time", station, count(*) AS v FROM (SELECT DISTINCT * FROM weatherdata) GROUP BY ALL)
SELECT 'flight' AS source_table, CAST(sum(r) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(sum(v) AS BIGINT) AS distinct_rows, CAST(count(*) FILTER (WHERE r > 1) AS BIGINT) AS repeated_keys,
       CAST(count(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM fk JOIN fd USING (flight_id)
UNION ALL
SELECT 'booking', CAST(sum(r) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(v) AS BIGINT),
       CAST(count(*) FILTER (WHERE r > 1) AS BIGINT), CAST(count(*) FILTER (WHERE v > 1) AS BIGINT)
FROM bk JOIN bd USING (booking_id)
UNION ALL
SELECT 'weatherdata', CAST(sum(r) AS BIGINT), CAST(count(*) AS BIGINT), CAST(sum(v) AS BIGINT),
       CAST(count(*) FILTER (WHERE r > 1) AS BIGINT), CAST(count(*) FILTER (WHERE v > 1) AS BIGINT)
FROM wk JOIN wd USING (log_date, "time", station)
