-- uses: solar_merge_load
SELECT metro, date, count(DISTINCT network_id) AS networks, count(*) AS readings,
    sum(amgo) AS total_amgo
FROM solar_merge_load
WHERE date IS NOT NULL AND hour IS NOT NULL
GROUP BY ALL
