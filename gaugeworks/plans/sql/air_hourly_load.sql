-- uses: air_inserted_readings
FROM air_history UNION ALL BY NAME FROM air_inserted_readings
