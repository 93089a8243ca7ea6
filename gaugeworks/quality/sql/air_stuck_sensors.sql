WITH steady AS (
    SELECT station_code, pollutant, date_trunc('hour', datetime) AS h, min(v) AS stuck_value
    FROM (UNPIVOT air_history ON pm10, pm25 INTO NAME pollutant VALUE v)
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
    GROUP BY ALL
    HAVING count(DISTINCT v) = 1
)
SELECT station_code, pollutant, min(h) AS first_hour, max(h) AS last_hour, count(*) AS hours,
    stuck_value
FROM (
    SELECT *, h - to_hours(row_number() OVER w) AS run
    FROM steady
    WINDOW w AS (PARTITION BY station_code, pollutant, stuck_value ORDER BY h)
)
GROUP BY station_code, pollutant, stuck_value, run
HAVING count(*) >= 6
