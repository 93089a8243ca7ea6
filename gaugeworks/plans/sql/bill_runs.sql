-- uses: bill_replies
SELECT run_utc, search_month AS year_month, district_code,
    n[1] AS electricity, n[2] AS heat, n[3] AS water_cool, n[4] AS water_hot
FROM (
    SELECT *,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND TRY_CAST(x AS DECIMAL(38, 19)) % 1 = 0
                THEN TRY_CAST(TRY_CAST(x AS DECIMAL(38, 19)) AS BIGINT) END
            FOR x IN [
                regexp_extract(item, '<' || child || '>([^<]*)<', 1)
                FOR child IN ['elect', 'heat', 'waterCool', 'waterHot']
            ]
        ] AS n
    FROM (SELECT run_utc, search_month, district_code, unnest(records) AS item FROM bill_replies)
)
