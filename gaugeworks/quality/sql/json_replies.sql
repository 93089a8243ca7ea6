-- uses: air_replies, water_replies, electricity_replies, solar_replies
-- uses: industrial_replies, plant_replies
SELECT 'air' AS log, * FROM air_replies
UNION ALL BY NAME SELECT 'water' AS log, * FROM water_replies
UNION ALL BY NAME SELECT 'electricity' AS log, * FROM electricity_replies
UNION ALL BY NAME SELECT 'solar' AS log, * FROM solar_replies
UNION ALL BY NAME SELECT 'industrial' AS log, * FROM industrial_replies
UNION ALL BY NAME SELECT 'plant' AS log, * FROM plant_replies
