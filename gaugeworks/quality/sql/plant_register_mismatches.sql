-- uses: plant_replies
SELECT nullif(name, '') AS plant_name,
    coalesce(listed.n, 0) AS listings, coalesce(entered.n, 0) AS register_entries,
    CASE WHEN name = '' THEN 'no_name'
        WHEN entered.n IS NULL THEN 'no_address'
        WHEN listed.n IS NULL THEN 'not_listed'
        ELSE 'repeated'
    END AS problem
FROM (
    SELECT coalesce(r ->> 'fltpltnm', '') AS name, count(*) AS n
    FROM (SELECT unnest(records) AS r FROM plant_replies)
    GROUP BY ALL
) listed
FULL JOIN (
    SELECT coalesce(plant_name, '') AS name, count(*) AS n FROM plant_addresses GROUP BY ALL
) entered USING (name)
WHERE name = '' OR listings <> 1 OR register_entries <> 1
