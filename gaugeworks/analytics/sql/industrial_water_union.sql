-- uses: industrial_water_daily_load, industrial_water_weekly_load
SELECT feed, mesurede, fltplt, fltpltnm, address, add_code,
    temperature, ph, ntu, electrical_conductivity, alkalinity, cod, tds, water_hardness
FROM (
    SELECT 'daily' AS feed, * FROM industrial_water_daily_load
    UNION ALL BY NAME
    SELECT 'weekly' AS feed, * FROM industrial_water_weekly_load
)
