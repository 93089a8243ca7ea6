WITH marked AS (
    SELECT *,
        coalesce(datetime > lag(datetime) OVER w + INTERVAL 3 HOUR, true) AS opens
    FROM water_history
    WHERE faculty_code IS NOT NULL AND datetime IS NOT NULL AND tb > 0.5 AND isfinite(tb)
    WINDOW w AS (PARTITION BY faculty_code ORDER BY datetime)
)
SELECT faculty_code, min(datetime) AS first_breach, max(datetime) AS last_breach,
    count(*) AS breaches, max(tb) AS peak_tb
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY faculty_code ORDER BY datetime) AS alert
    FROM marked
)
GROUP BY faculty_code, alert
