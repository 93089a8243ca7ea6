-- uses: industrial_water_daily_load, province_names
SELECT grain, date_trunc(grain, mesurede)::DATE AS period_start, official_name AS metro, iso_code,
    count(*) AS samples, count(DISTINCT fltplt) AS plants,
    avg(temperature) AS avg_temperature, avg(ph) AS avg_ph, avg(ntu) AS avg_ntu,
    avg(electrical_conductivity) AS avg_electrical_conductivity, avg(alkalinity) AS avg_alkalinity
FROM industrial_water_daily_load JOIN province_names ON name = split_part(address, ' ', 1),
    (VALUES ('day'), ('week'), ('month')) grains(grain)
WHERE mesurede IS NOT NULL
GROUP BY ALL
