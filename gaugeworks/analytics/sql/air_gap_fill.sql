WITH hours AS (
    SELECT station_code, date_trunc('hour', datetime) AS h, avg(pm25) AS v
    FROM air_history
    WHERE station_code IS NOT NULL AND datetime IS NOT NULL AND pm25 >= 0 AND isfinite(pm25)
    GROUP BY ALL
)
SELECT station_code, h AS hour_start, v AS pm25, false AS filled FROM hours
UNION ALL
SELECT a.station_code, a.h + to_hours(k), a.v + (b.v - a.v) * k / date_diff('hour', a.h, b.h), true
FROM hours a ASOF JOIN hours b ON a.station_code = b.station_code AND a.h < b.h, range(1, 7) step(k)
WHERE date_diff('hour', a.h, b.h) BETWEEN k + 1 AND 7
