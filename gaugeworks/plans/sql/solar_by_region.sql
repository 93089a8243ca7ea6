-- uses: solar_merge_load
SELECT s.*, iso_code AS isocode FROM solar_merge_load s JOIN provinces p ON p.metro = s.metro
