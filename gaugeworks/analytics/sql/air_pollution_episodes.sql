WITH hours AS (
    SELECT metro, date_trunc('hour', datetime) AS h, avg(pm25) AS v
    FROM air_history
    WHERE metro IS NOT NULL AND datetime IS NOT NULL AND pm25 >= 0 AND isfinite(pm25)
    GROUP BY ALL
)
SELECT metro, min(h) AS first_hour, max(h) AS last_hour, count(*) AS hours,
    max(v) AS peak_pm25, avg(v) AS mean_pm25
FROM (
    SELECT *, h - to_hours(row_number() OVER (PARTITION BY metro ORDER BY h)) AS spell
    FROM hours WHERE v > 35
)
GROUP BY metro, spell
HAVING count(*) >= 3
