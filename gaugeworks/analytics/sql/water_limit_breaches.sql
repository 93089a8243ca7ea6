SELECT faculty_code, h::DATE AS date, count(DISTINCT h) AS measured_hours,
    count(DISTINCT h) FILTER (outside AND measure = 'cl') AS cl_hours,
    count(DISTINCT h) FILTER (outside AND measure = 'ph') AS ph_hours,
    count(DISTINCT h) FILTER (outside AND measure = 'tb') AS tb_hours,
    count(DISTINCT h) FILTER (outside) AS breach_hours,
    max(v) FILTER (measure = 'tb') AS max_tb
FROM (
    SELECT *, date_trunc('hour', datetime) AS h, v < low OR v > high AS outside
    FROM (UNPIVOT water_history ON cl, ph, tb INTO NAME measure VALUE v)
    JOIN (VALUES ('cl', 0.1, 4.0), ('ph', 5.8, 8.5), ('tb', 0.0, 0.5)) limits(measure, low, high)
        USING (measure)
    WHERE faculty_code IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
)
GROUP BY ALL
