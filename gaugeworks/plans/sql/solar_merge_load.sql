-- uses: solar_extract
SELECT hour, date, metro, amgo, region_code, network_id
FROM solar_extract
QUALIFY date IS NULL OR hour IS NULL
    OR run_utc = min(run_utc) OVER (PARTITION BY network_id, date, hour, metro)
