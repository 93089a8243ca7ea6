SELECT station_code, hour_start,
    count(coarse) OVER w AS pm10_hours, count(fine) OVER w AS pm25_hours,
    CASE WHEN pm10_hours >= 18 THEN avg(coarse) OVER w END AS pm10_24h,
    CASE WHEN pm25_hours >= 18 THEN avg(fine) OVER w END AS pm25_24h
FROM (
    SELECT station_code, date_trunc('hour', datetime) AS hour_start,
        avg(pm10) FILTER (pm10 >= 0 AND isfinite(pm10)) AS coarse,
        avg(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS fine
    FROM air_history
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY station_code ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
