SELECT metro, datetime, station_code, pm25,
    count(*) OVER w AS peers, median(pm25) OVER w AS peer_median, mad(pm25) OVER w AS peer_mad
FROM air_history
WHERE metro IS NOT NULL AND datetime IS NOT NULL AND pm25 >= 0 AND isfinite(pm25)
WINDOW w AS (PARTITION BY metro, date_trunc('hour', datetime))
QUALIFY peer_mad > 0 AND abs(pm25 - peer_median) > 6 * peer_mad
