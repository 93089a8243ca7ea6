WITH states AS (
    SELECT DISTINCT ON (station_code, datetime) station_code, datetime, station_name, metro
    FROM air_history
    WHERE datetime = batch_hour
        AND station_code IS NOT NULL AND station_name IS NOT NULL AND metro IS NOT NULL
    ORDER BY station_name, metro
), runs AS (
    SELECT station_code, station_name, metro, min(datetime) AS valid_from, count(*) AS hours_seen
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY station_code ORDER BY datetime)
            - row_number() OVER (PARTITION BY station_code, station_name, metro ORDER BY datetime)
                AS run
        FROM states
    )
    GROUP BY station_code, station_name, metro, run
)
SELECT station_code, (row_number() OVER w)::INTEGER AS version, station_name, metro,
    valid_from, lead(valid_from) OVER w AS valid_to, hours_seen
FROM runs
WINDOW w AS (PARTITION BY station_code ORDER BY valid_from)
