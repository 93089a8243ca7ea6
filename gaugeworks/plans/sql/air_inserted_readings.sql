-- uses: air_hourly_landing
SELECT *
FROM air_hourly_landing polled
ANTI JOIN air_history USING (datetime, station_code)
WHERE NOT EXISTS (
    FROM air_hourly_landing earlier
    WHERE earlier.datetime = polled.datetime
        AND earlier.station_code = polled.station_code
        AND earlier.batch_hour < polled.batch_hour
)
