-- uses: water_hourly_landing
SELECT *
FROM water_hourly_landing polled
ANTI JOIN water_history USING (datetime, faculty_code)
WHERE NOT EXISTS (
    FROM water_hourly_landing earlier
    WHERE earlier.datetime = polled.datetime
        AND earlier.faculty_code = polled.faculty_code
        AND earlier.batch_hour < polled.batch_hour
)
