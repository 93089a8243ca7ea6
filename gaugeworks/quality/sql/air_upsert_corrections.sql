-- uses: air_hourly_landing
SELECT * FROM air_history ANTI JOIN air_hourly_landing USING (datetime, station_code)
UNION ALL BY NAME
SELECT * FROM air_hourly_landing
WHERE datetime IS NOT NULL AND station_code IS NOT NULL
QUALIFY batch_hour = max(batch_hour) OVER (PARTITION BY datetime, station_code)
