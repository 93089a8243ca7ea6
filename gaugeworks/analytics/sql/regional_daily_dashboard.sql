-- uses: air_period_summary, water_period_summary, solar_period_summary
SELECT period_start AS date, metro, iso_code,
    coalesce(a.readings, 0) AS air_readings,
    coalesce(w.readings, 0) AS water_readings,
    coalesce(s.readings, 0) AS solar_readings,
    avg_pm10, avg_pm25, avg_o3, avg_cl, avg_ph, avg_tb, total_amgo
FROM (FROM air_period_summary WHERE grain = 'day') a
FULL JOIN (FROM water_period_summary WHERE grain = 'day') w USING (period_start, metro, iso_code)
FULL JOIN (FROM solar_period_summary WHERE grain = 'day') s USING (period_start, metro, iso_code)
