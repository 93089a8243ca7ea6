-- uses: water_hourly_landing, province_names
SELECT iso_code AS iso_3166_2_code, datetime, name AS metro, faculty_name, cl, ph, tb
FROM water_hourly_landing JOIN province_names ON name = split_part(faculty_addr, ' ', 1)
WHERE batch_hour = (SELECT max(batch_hour) FROM water_hourly_landing)
