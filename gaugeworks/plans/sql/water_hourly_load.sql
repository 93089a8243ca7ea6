-- uses: water_inserted_readings
FROM water_history UNION ALL BY NAME FROM water_inserted_readings
