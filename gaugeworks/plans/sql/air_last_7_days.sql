-- uses: air_hourly_load, province_names
SELECT h.* EXCLUDE (batch_hour), iso_code AS iso_3166_2_code
FROM air_hourly_load h JOIN province_names ON name = metro
WHERE datetime::DATE > DATE '2024-02-29' - 7
