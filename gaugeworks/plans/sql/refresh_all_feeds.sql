-- uses: plant_directory, air_hourly_load, water_hourly_load
-- uses: industrial_water_daily_load, industrial_water_weekly_load, electricity_usage_load
-- uses: energy_bills_load, solar_merge_load, air_current_by_metro
-- uses: air_last_7_days, water_current_by_metro, water_last_7_days
-- uses: electricity_by_region, bills_by_district, solar_by_region
SELECT 'plant_directory' AS job, count(*) AS row_count FROM plant_directory
UNION ALL SELECT 'air_hourly_load', count(*) FROM air_hourly_load
UNION ALL SELECT 'water_hourly_load', count(*) FROM water_hourly_load
UNION ALL SELECT 'industrial_water_daily_load', count(*) FROM industrial_water_daily_load
UNION ALL SELECT 'industrial_water_weekly_load', count(*) FROM industrial_water_weekly_load
UNION ALL SELECT 'electricity_usage_load', count(*) FROM electricity_usage_load
UNION ALL SELECT 'energy_bills_load', count(*) FROM energy_bills_load
UNION ALL SELECT 'solar_merge_load', count(*) FROM solar_merge_load
UNION ALL SELECT 'air_current_by_metro', count(*) FROM air_current_by_metro
UNION ALL SELECT 'air_last_7_days', count(*) FROM air_last_7_days
UNION ALL SELECT 'water_current_by_metro', count(*) FROM water_current_by_metro
UNION ALL SELECT 'water_last_7_days', count(*) FROM water_last_7_days
UNION ALL SELECT 'electricity_by_region', count(*) FROM electricity_by_region
UNION ALL SELECT 'bills_by_district', count(*) FROM bills_by_district
UNION ALL SELECT 'solar_by_region', count(*) FROM solar_by_region
