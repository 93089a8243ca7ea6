SELECT metro, pollutant,
    isodow(datetime)::INTEGER AS weekday, hour(datetime)::INTEGER AS hour_of_day,
    count(*) AS readings, avg(v) AS mean_value, stddev_samp(v) AS sd_value
FROM (UNPIVOT air_history ON so2, co, o3, no2, pm10, pm25 INTO NAME pollutant VALUE v)
WHERE metro IS NOT NULL AND datetime IS NOT NULL AND v >= 0 AND isfinite(v)
GROUP BY ALL
