WITH hours AS (
    SELECT station_code, date_trunc('hour', datetime) AS h, avg(o3) AS v
    FROM air_history
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND o3 >= 0 AND isfinite(o3)
    GROUP BY ALL
)
SELECT station_code, last_hour::DATE AS date, count(*) AS windows, max(mean) AS max_o3_8h
FROM (
    SELECT station_code, h + to_hours(k) AS last_hour, avg(v) AS mean
    FROM hours, range(8) later(k)
    GROUP BY ALL
    HAVING count(*) >= 6
)
GROUP BY ALL
