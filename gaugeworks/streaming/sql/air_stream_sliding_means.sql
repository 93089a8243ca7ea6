SELECT metro, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS readings,
    avg(pm10) FILTER (pm10 >= 0 AND isfinite(pm10)) AS avg_pm10,
    avg(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS avg_pm25,
    max(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS max_pm25
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, datetime) - to_hours(6 * k) AS window_start
    FROM air_history, range(4) earlier(k)
    WHERE metro IS NOT NULL AND datetime IS NOT NULL
)
GROUP BY ALL
