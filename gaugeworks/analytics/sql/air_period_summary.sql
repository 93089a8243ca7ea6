-- uses: province_names
SELECT grain, date_trunc(grain, datetime)::DATE AS period_start, official_name AS metro, iso_code,
    count(*) AS readings,
    avg(so2) FILTER (so2 >= 0 AND isfinite(so2)) AS avg_so2,
    avg(co) FILTER (co >= 0 AND isfinite(co)) AS avg_co,
    avg(o3) FILTER (o3 >= 0 AND isfinite(o3)) AS avg_o3,
    avg(no2) FILTER (no2 >= 0 AND isfinite(no2)) AS avg_no2,
    avg(pm10) FILTER (pm10 >= 0 AND isfinite(pm10)) AS avg_pm10,
    avg(pm25) FILTER (pm25 >= 0 AND isfinite(pm25)) AS avg_pm25
FROM air_history JOIN province_names ON name = metro,
    (VALUES ('day'), ('week'), ('month')) grains(grain)
WHERE datetime IS NOT NULL
GROUP BY ALL
