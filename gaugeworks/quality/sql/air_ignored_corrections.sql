-- uses: air_hourly_landing, air_hourly_load
SELECT p.*, stored_rows, stored_batch_hour
FROM air_hourly_landing p
JOIN (
    SELECT datetime, station_code, count(*) AS stored_rows, min(batch_hour) AS stored_batch_hour
    FROM air_hourly_load GROUP BY ALL
) USING (datetime, station_code)
WHERE NOT EXISTS (
    FROM air_hourly_load s
    WHERE s.datetime = p.datetime AND s.station_code = p.station_code
        AND [s.so2, s.co, s.o3, s.no2, s.pm10, s.pm25]
            IS NOT DISTINCT FROM [p.so2, p.co, p.o3, p.no2, p.pm10, p.pm25]
)
