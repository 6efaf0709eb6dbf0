WITH lo AS (SELECT min(CAST(departure AS DATE)) AS d FROM flight)
SELECT f.* FROM flight f, lo
WHERE CAST(f.departure AS DATE) BETWEEN CAST(lo.d + INTERVAL 14 DAY AS DATE) AND CAST(lo.d + INTERVAL 44 DAY AS DATE)
