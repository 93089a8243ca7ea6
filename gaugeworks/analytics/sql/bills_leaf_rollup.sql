-- uses: bills_by_district
SELECT CASE grouping(iso_code, town) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'nation' END
        AS level,
    iso_code, town, count(*) AS bills,
    avg(electricity) AS avg_electricity, avg(heat) AS avg_heat,
    avg(water_cool) AS avg_water_cool, avg(water_hot) AS avg_water_hot
FROM (
    SELECT *, string_split(city, ' ')[1] AS town, coalesce(city LIKE '% _%', false) AS ward
    FROM bills_by_district
    WHERE iso_code IS NOT NULL
    QUALIFY ward OR NOT bool_or(ward) OVER (PARTITION BY iso_code, town, year_month)
)
GROUP BY ROLLUP (iso_code, town)
HAVING count(*) > 0
