-- uses: solar_by_region
SELECT grain, date_trunc(grain, date)::DATE AS period_start, metro, isocode AS iso_code,
    count(*) AS readings, sum(amgo) AS total_amgo
FROM solar_by_region, (VALUES ('day'), ('week'), ('month')) grains(grain)
WHERE date IS NOT NULL
GROUP BY ALL
