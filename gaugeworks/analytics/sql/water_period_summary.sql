-- uses: province_names
SELECT grain, date_trunc(grain, datetime)::DATE AS period_start, official_name AS metro, iso_code,
    count(*) AS readings, count(DISTINCT faculty_code) AS facilities,
    avg(cl) FILTER (cl >= 0 AND isfinite(cl)) AS avg_cl,
    avg(ph) FILTER (ph >= 0 AND isfinite(ph)) AS avg_ph,
    avg(tb) FILTER (tb >= 0 AND isfinite(tb)) AS avg_tb
FROM water_history JOIN province_names ON name = split_part(faculty_addr, ' ', 1),
    (VALUES ('day'), ('week'), ('month')) grains(grain)
WHERE datetime IS NOT NULL
GROUP BY ALL
