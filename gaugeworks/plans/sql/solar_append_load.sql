-- uses: solar_extract
SELECT hour, date, metro, amgo, region_code, network_id FROM solar_extract
