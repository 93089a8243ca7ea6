SELECT *,
    sum(readings) OVER (PARTITION BY feed ORDER BY delay_hours)
        / sum(readings) OVER (PARTITION BY feed) AS cumulative_share
FROM (
    SELECT feed,
        greatest(least(date_diff('hour', datetime, batch_hour), 241), -1)::INTEGER AS delay_hours,
        count(*) AS readings, count(DISTINCT site) AS sites
    FROM (
        SELECT 'air' AS feed, datetime, batch_hour, station_code AS site FROM air_history
        UNION ALL
        SELECT 'water', datetime, batch_hour, faculty_code FROM water_history
    )
    WHERE datetime IS NOT NULL
    GROUP BY ALL
)
