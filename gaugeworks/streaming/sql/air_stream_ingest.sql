-- uses: air_hourly_landing
SELECT * EXCLUDE (arrival)
FROM (
    SELECT *, TIMESTAMP '-infinity' AS arrival FROM air_history
    UNION ALL BY NAME
    SELECT *, batch_hour AS arrival FROM air_hourly_landing
)
QUALIFY arrival = min(arrival) OVER (PARTITION BY datetime, station_code)
