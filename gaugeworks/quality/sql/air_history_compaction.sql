SELECT * EXCLUDE (batch_hour), min(batch_hour) AS batch_hour, count(*) AS copies
FROM air_history
GROUP BY ALL
