-- uses: province_names
SELECT iso_code, hour_start, coalesce(a.n, 0) AS air_readings, coalesce(w.n, 0) AS water_readings,
    avg_pm25, avg_tb
FROM (
    SELECT iso_code, date_trunc('hour', datetime) AS hour_start, count(*) AS n,
        avg(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS avg_pm25
    FROM air_history JOIN province_names ON name = metro
    WHERE datetime IS NOT NULL
    GROUP BY ALL
) a
FULL JOIN (
    SELECT iso_code, date_trunc('hour', datetime) AS hour_start, count(*) AS n,
        avg(tb) FILTER (tb >= 0 AND isfinite(tb)) AS avg_tb
    FROM water_history JOIN province_names ON name = split_part(faculty_addr, ' ', 1)
    WHERE datetime IS NOT NULL
    GROUP BY ALL
) w USING (iso_code, hour_start)
