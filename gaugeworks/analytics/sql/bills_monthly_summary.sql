-- uses: bills_by_district
SELECT year_month, iso_code, p.metro, count(*) AS bills,
    avg(electricity) AS avg_electricity, avg(heat) AS avg_heat,
    avg(water_cool) AS avg_water_cool, avg(water_hot) AS avg_water_hot
FROM bills_by_district JOIN provinces p USING (iso_code)
GROUP BY ALL
