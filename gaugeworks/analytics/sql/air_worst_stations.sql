SELECT metro, week_start,
    row_number() OVER (PARTITION BY metro, week_start ORDER BY avg_pm25 DESC, station_code)::INTEGER
        AS position,
    station_code, readings, avg_pm25
FROM (
    SELECT metro, date_trunc('week', datetime)::DATE AS week_start, station_code,
        count(*) AS readings, avg(pm25) AS avg_pm25
    FROM air_history
    WHERE metro IS NOT NULL AND station_code IS NOT NULL AND datetime IS NOT NULL
        AND pm25 >= 0 AND isfinite(pm25)
    GROUP BY ALL
    HAVING count(*) >= 24
)
QUALIFY position <= 5
