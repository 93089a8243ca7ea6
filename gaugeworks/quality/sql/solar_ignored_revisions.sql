-- uses: solar_extract
WITH versions AS (
    SELECT network_id, metro, date, hour, run_utc, max(amgo) AS amount
    FROM solar_extract
    WHERE date IS NOT NULL AND hour IS NOT NULL
    GROUP BY ALL
)
SELECT network_id, metro, date, count(*) AS revised_hours,
    sum(before) AS stored_amgo, sum(after) AS revised_amgo
FROM (
    SELECT network_id, metro, date, hour,
        first(amount ORDER BY run_utc) AS before, last(amount ORDER BY run_utc) AS after
    FROM versions
    GROUP BY ALL
)
WHERE before IS DISTINCT FROM after
GROUP BY ALL
