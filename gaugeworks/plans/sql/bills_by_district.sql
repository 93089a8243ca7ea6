-- uses: energy_bills_load, province_names
SELECT iso_code, string_split(district_name, ' ')[1] AS metro,
    CASE WHEN contains(district_name, ' ') THEN district_name[strpos(district_name, ' ') + 1:] END
        AS city,
    year_month[:4] || '-' || year_month[5:] AS year_month,
    electricity, heat, water_cool, water_hot
FROM energy_bills_load
LEFT JOIN districts USING (district_code)
LEFT JOIN province_names ON name = string_split(district_name, ' ')[1]
WHERE district_code::VARCHAR NOT LIKE '%000'
    AND electricity IS NOT NULL AND heat IS NOT NULL
    AND water_cool IS NOT NULL AND water_hot IS NOT NULL
