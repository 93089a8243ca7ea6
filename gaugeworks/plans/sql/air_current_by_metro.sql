-- uses: air_hourly_landing
SELECT iso_code AS iso_3166_2_code, datetime, metro,
    avg(so2) AS avg_so2, avg(co) AS avg_co, avg(o3) AS avg_o3,
    avg(no2) AS avg_no2, avg(pm10) AS avg_pm10, avg(pm25) AS avg_pm25
FROM air_hourly_landing JOIN provinces USING (metro)
WHERE datetime IS NOT NULL AND batch_hour = (SELECT max(batch_hour) FROM air_hourly_landing)
GROUP BY ALL
