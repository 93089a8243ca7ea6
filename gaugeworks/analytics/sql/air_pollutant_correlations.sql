SELECT metro, names[i] AS pollutant_a, names[j] AS pollutant_b,
    count(*) FILTER (usable) AS pairs,
    CASE WHEN count(DISTINCT x) FILTER (usable) > 1 AND count(DISTINCT y) FILTER (usable) > 1
        THEN corr(x, y) FILTER (usable) END AS correlation
FROM (
    SELECT metro, i, j, ['so2', 'co', 'o3', 'no2', 'pm10', 'pm25'] AS names,
        [so2, co, o3, no2, pm10, pm25][i] AS x,
        [so2, co, o3, no2, pm10, pm25][j] AS y,
        x >= 0 AND isfinite(x) AND y >= 0 AND isfinite(y) AS usable
    FROM air_history, range(1, 7) a(i), range(1, 7) b(j)
    WHERE metro IS NOT NULL AND i < j
)
GROUP BY ALL
