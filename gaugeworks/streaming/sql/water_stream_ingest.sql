-- uses: water_hourly_landing
SELECT * EXCLUDE (arrival)
FROM (
    SELECT *, TIMESTAMP '-infinity' AS arrival FROM water_history
    UNION ALL BY NAME
    SELECT *, batch_hour AS arrival FROM water_hourly_landing
)
QUALIFY arrival = min(arrival) OVER (PARTITION BY datetime, faculty_code)
