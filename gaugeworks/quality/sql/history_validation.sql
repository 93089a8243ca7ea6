-- uses: province_names
WITH readings AS (
    SELECT 'air_history' AS table_name, datetime, batch_hour, station_code AS code,
        metro AS province, [so2, co, o3, no2, pm10, pm25] AS measures
    FROM air_history
    UNION ALL
    SELECT 'water_history', datetime, batch_hour, faculty_code,
        split_part(faculty_addr, ' ', 1), [cl, ph, tb]
    FROM water_history
), counts AS (
    SELECT table_name, count(*) AS total_rows,
        count(*) FILTER (datetime IS NULL) AS null_time,
        count(*) FILTER (code IS NULL) AS null_code,
        count(*) FILTER (name IS NULL) AS unknown_province,
        count(*) FILTER (datetime > batch_hour + INTERVAL 1 HOUR) AS future_time,
        count(*) FILTER (list_count(measures) = 0) AS no_values,
        count(*) FILTER (len([v FOR v IN measures IF v < 0 OR NOT isfinite(v)]) > 0)
            AS invalid_value,
        count(*) FILTER (datetime IS NOT NULL AND code IS NOT NULL AND alike > 1) AS repeated_key
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, datetime, code) AS alike FROM readings)
    LEFT JOIN province_names ON name = province
    GROUP BY table_name
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (
    UNPIVOT (
        SELECT table_name, coalesce(COLUMNS(* EXCLUDE (table_name)), 0)
        FROM (VALUES ('air_history'), ('water_history')) checked(table_name)
        LEFT JOIN counts USING (table_name)
    )
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows
)
