-- uses: json_replies
SELECT feed, spelling, count(*) AS records,
    min(run_utc) AS first_run_utc, max(run_utc) AS last_run_utc
FROM (
    SELECT log AS feed, run_utc,
        nullif(CASE log
            WHEN 'air' THEN r ->> 'sidoName'
            WHEN 'solar' THEN r ->> 'regionNm'
            WHEN 'electricity' THEN r ->> 'metro'
            ELSE split_part(r ->> 'fcltyAddr', ' ', 1)
        END, '') AS spelling
    FROM (SELECT log, run_utc, unnest(records) AS r FROM json_replies)
    WHERE log IN ('air', 'water', 'electricity', 'solar')
)
ANTI JOIN provinces ON CASE feed
    WHEN 'air' THEN spelling = air_name
    WHEN 'solar' THEN spelling = solar_name
    ELSE spelling IN (metro, legacy_name)
END
GROUP BY ALL
