WITH RECURSIVE sites AS (
    SELECT DISTINCT station_code, metro, station_name
    FROM air_history WHERE station_code IS NOT NULL
), reached AS (
    SELECT station_code, station_code AS other FROM sites
    UNION
    SELECT r.station_code, b.station_code
    FROM reached r
    JOIN sites a ON a.station_code = r.other
    JOIN sites b ON a.metro = b.metro AND a.station_name = b.station_name
)
SELECT station_code, lineage_code,
    count(*) OVER (PARTITION BY lineage_code) AS lineage_size,
    sum(n) OVER (PARTITION BY lineage_code)::BIGINT AS lineage_readings
FROM (SELECT station_code, min(other) AS lineage_code FROM reached GROUP BY ALL)
JOIN (SELECT station_code, count(*) AS n FROM air_history GROUP BY ALL) USING (station_code)
