WITH lo AS (SELECT min(CAST(departure AS DATE)) AS d FROM flight),
win AS (SELECT d AS lo, CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS hi FROM lo)
SELECT greatest(max(win.hi), coalesce(max(CAST(f.arrival AS DATE)), max(win.hi))) AS horizon_date
FROM win LEFT JOIN flight f ON CAST(f.departure AS DATE) BETWEEN win.lo AND win.hi
