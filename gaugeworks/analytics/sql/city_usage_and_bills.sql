-- uses: electricity_by_region, bills_by_district
SELECT *, electricity / nullif(power_use, 0) AS charge_per_kwh
FROM (
    SELECT iso_code, city,
        try_strptime(regexp_extract(year_month, '^\d{4}-\d\d?$'), '%Y-%m')::DATE AS month_start,
        avg(power_use) AS power_use
    FROM electricity_by_region GROUP BY ALL
)
JOIN (
    SELECT iso_code, city,
        try_strptime(regexp_extract(year_month, '^\d{4}-\d\d?$'), '%Y-%m')::DATE AS month_start,
        avg(b.electricity) AS electricity,
        avg(b.electricity + heat + water_cool + water_hot) AS total_charges
    FROM bills_by_district b GROUP BY ALL
) USING (iso_code, city, month_start)
