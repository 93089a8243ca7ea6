SELECT DISTINCT ON (station_code) station_code, datetime, pm25, batch_hour,
    max(batch_hour) OVER (PARTITION BY station_code) AS last_heard,
    count(*) OVER (PARTITION BY station_code) AS readings
FROM air_history
WHERE station_code IS NOT NULL AND pm25 >= 0 AND isfinite(pm25)
    AND datetime <= batch_hour + INTERVAL 1 HOUR
ORDER BY datetime DESC, batch_hour, pm25 DESC
