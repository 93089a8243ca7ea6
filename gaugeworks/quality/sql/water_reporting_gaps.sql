SELECT faculty_code, h + INTERVAL 1 HOUR AS first_missing,
    lead(h) OVER (PARTITION BY faculty_code ORDER BY h) - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', h, last_missing) AS missing_hours
FROM (
    SELECT DISTINCT faculty_code, date_trunc('hour', datetime) AS h
    FROM (UNPIVOT water_history ON cl, ph, tb INTO NAME measure VALUE v)
    WHERE faculty_code IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
)
QUALIFY missing_hours > 0
