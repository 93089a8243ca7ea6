-- uses: solar_merge_load
WITH hours AS (
    SELECT network_id, metro, date, (hour[:2]::INTEGER + 23) % 24 + 1 AS h, max(amgo) AS amount
    FROM solar_merge_load
    WHERE date IS NOT NULL AND hour IS NOT NULL AND amgo IS NOT NULL
    GROUP BY ALL
)
SELECT network_id, metro, date, max(amount) AS peak_amgo,
    first(h ORDER BY amount DESC, h) AS peak_hour,
    count(*) FILTER (amount > 0) AS producing_hours,
    max(amount - before) AS steepest_rise
FROM hours
LEFT JOIN (SELECT network_id, metro, date, h + 1 AS h, amount AS before FROM hours)
    USING (network_id, metro, date, h)
GROUP BY ALL
