SELECT station_code, h + INTERVAL 1 HOUR AS first_missing,
    lead(h) OVER (PARTITION BY station_code ORDER BY h) - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', h, last_missing) AS missing_hours
FROM (
    SELECT DISTINCT station_code, date_trunc('hour', datetime) AS h
    FROM (UNPIVOT air_history ON so2, co, o3, no2, pm10, pm25 INTO NAME measure VALUE v)
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
)
QUALIFY missing_hours > 0
