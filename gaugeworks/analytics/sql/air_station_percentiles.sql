SELECT station_code, month_start, pollutant, len(sorted) AS readings,
    sorted[(50 * readings + 99) // 100] AS p50,
    sorted[(90 * readings + 99) // 100] AS p90,
    sorted[(98 * readings + 99) // 100] AS p98,
    sorted[-1] AS max_value
FROM (
    SELECT station_code, date_trunc('month', datetime)::DATE AS month_start, pollutant,
        list(v ORDER BY v) AS sorted
    FROM (UNPIVOT air_history ON so2, co, o3, no2, pm10, pm25 INTO NAME pollutant VALUE v)
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
    GROUP BY ALL
)
