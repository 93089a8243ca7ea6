WITH RECURSIVE passes AS (
    SELECT station_code, pollutant, count(*) AS readings, list(v) AS remaining
    FROM (UNPIVOT air_history ON pm10, pm25 INTO NAME pollutant VALUE v)
    WHERE station_code IS NOT NULL AND v >= 0 AND isfinite(v)
    GROUP BY ALL
    UNION ALL
    SELECT station_code, pollutant, readings, inside
    FROM (
        SELECT *, [v FOR v IN remaining IF abs(v - mean) <= 3 * spread] AS inside
        FROM (
            SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS spread FROM passes
        )
        WHERE spread > 0
    )
    WHERE len(inside) < len(remaining)
)
SELECT DISTINCT ON (station_code, pollutant)
    station_code, pollutant, readings, len(remaining) AS kept,
    list_avg(remaining) AS baseline, list_stddev_samp(remaining) AS spread
FROM passes
ORDER BY kept
