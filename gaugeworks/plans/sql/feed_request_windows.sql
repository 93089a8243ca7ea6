SELECT 'water' AS feed, network_id::VARCHAR AS source, run_utc,
    date_trunc('hour', run_utc + INTERVAL 8 HOUR) AS window_start,
    date_trunc('hour', run_utc + INTERVAL 9 HOUR) AS window_end
FROM water_responses
UNION
SELECT 'industrial_' || feed, fltplt, run_utc,
    (run_utc + INTERVAL 9 HOUR)::DATE - INTERVAL 8 MONTH,
    (run_utc + INTERVAL 9 HOUR)::DATE::TIMESTAMP
FROM industrial_responses
UNION
SELECT 'solar', network_id::VARCHAR, run_utc,
    (run_utc::DATE - 29)::TIMESTAMP, (run_utc::DATE - 29)::TIMESTAMP
FROM solar_responses
