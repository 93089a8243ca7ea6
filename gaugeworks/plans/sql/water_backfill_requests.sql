-- uses: water_replies
WITH polls AS (
    SELECT *, date_trunc('hour', run_utc + INTERVAL 9 HOUR) AS batch_hour FROM water_replies
)
SELECT network_id, batch_hour,
    strftime(batch_hour - INTERVAL 1 HOUR, '%Y-%m-%d') AS st_dt,
    strftime(batch_hour - INTERVAL 1 HOUR, '%H') AS st_tm,
    strftime(batch_hour, '%Y-%m-%d') AS ed_dt,
    strftime(batch_hour, '%H') AS ed_tm
FROM (
    SELECT network_id,
        unnest((
            SELECT generate_series(min(batch_hour), max(batch_hour), INTERVAL 1 HOUR) FROM polls
        )) AS batch_hour
    FROM (SELECT DISTINCT network_id FROM polls)
    EXCEPT
    SELECT network_id, batch_hour FROM polls WHERE len(records) > 0
)
