-- uses: electricity_replies, province_names
SELECT run_utc, official_name AS metro, nullif(r ->> 'city', '') AS city,
    nullif(r ->> 'year', '') || '-' || nullif(r ->> 'month', '') AS year_month,
    CASE WHEN regexp_full_match(homes, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND TRY_CAST(homes AS DECIMAL(38, 19)) % 1 = 0
        THEN TRY_CAST(TRY_CAST(homes AS DECIMAL(38, 19)) AS BIGINT) END AS house_count,
    n[1] AS power_use, n[2] AS bill
FROM (
    SELECT *, r ->> 'metro' AS spelling, r ->> 'houseCnt' AS homes,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [r ->> 'powerUsage', r ->> 'bill']
        ] AS n
    FROM (SELECT run_utc, unnest(records) AS r FROM electricity_replies)
)
LEFT JOIN province_names ON name = spelling
