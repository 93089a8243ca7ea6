-- uses: air_inserted_readings
SELECT station_code, datetime::DATE AS date, count(*) AS readings, count(added) AS added_readings,
    avg(pm10) FILTER (pm10 >= 0 AND isfinite(pm10)) AS avg_pm10,
    avg(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS avg_pm25,
    max(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS max_pm25
FROM (FROM air_history UNION ALL BY NAME SELECT *, true AS added FROM air_inserted_readings)
WHERE station_code IS NOT NULL AND datetime IS NOT NULL
GROUP BY ALL
