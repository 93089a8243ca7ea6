-- uses: industrial_water_daily_load, industrial_water_weekly_load
SELECT d.fltplt, mesurede, temperature, ph, ntu, electrical_conductivity, alkalinity,
    weekly_date, cod, tds, water_hardness
FROM (FROM industrial_water_daily_load WHERE mesurede IS NOT NULL) d
ASOF LEFT JOIN (
    SELECT fltplt, mesurede AS weekly_date,
        avg(cod) AS cod, avg(tds) AS tds, avg(water_hardness) AS water_hardness
    FROM industrial_water_weekly_load
    WHERE mesurede IS NOT NULL
    GROUP BY ALL
) w ON d.fltplt = w.fltplt AND mesurede >= weekly_date
