WITH pollutant_days AS (
    SELECT metro, station_code, datetime::DATE AS date, pollutant,
        if(pollutant LIKE 'pm%', avg(v), max(v)) AS figure
    FROM (UNPIVOT air_history ON so2, co, o3, no2, pm10, pm25 INTO NAME pollutant VALUE v)
    WHERE metro IS NOT NULL AND station_code IS NOT NULL AND datetime IS NOT NULL
        AND v >= 0 AND isfinite(v)
    GROUP BY metro, station_code, date, pollutant
), bands(pollutant, good, moderate, bad) AS (
    VALUES ('so2', 0.02, 0.05, 0.15), ('co', 2, 9, 15), ('o3', 0.03, 0.09, 0.15),
        ('no2', 0.03, 0.06, 0.2), ('pm10', 30, 80, 150), ('pm25', 15, 35, 75)
)
SELECT metro, date_trunc('month', date)::DATE AS month_start, count(*) AS station_days,
    count(*) FILTER (grade = 0) AS good_days, count(*) FILTER (grade = 1) AS moderate_days,
    count(*) FILTER (grade = 2) AS bad_days, count(*) FILTER (grade = 3) AS very_bad_days
FROM (
    SELECT metro, station_code, date,
        max(CASE WHEN figure <= good THEN 0 WHEN figure <= moderate THEN 1
            WHEN figure <= bad THEN 2 ELSE 3 END) AS grade
    FROM pollutant_days JOIN bands USING (pollutant)
    GROUP BY ALL
)
GROUP BY ALL
