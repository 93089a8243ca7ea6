-- uses: water_hourly_load, province_names
SELECT datetime, name AS metro, faculty_name, cl, ph, tb, iso_code AS iso_3166_2_code
FROM water_hourly_load JOIN province_names ON name = split_part(faculty_addr, ' ', 1)
WHERE datetime::DATE > DATE '2024-02-29' - 7
