-- uses: solar_replies
SELECT run_utc, network_id, printf('%02d:00:00', (number % 24 + 24) % 24) AS hour,
    date, metro, n[1] AS amgo, solar_code AS region_code
FROM (
    SELECT *, r ->> 'regionNm' AS spelling, r ->> 'tradeNo' AS trade,
        CASE WHEN regexp_full_match(trade, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND TRY_CAST(trade AS DECIMAL(38, 19)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(trade AS DECIMAL(38, 19)) AS BIGINT) END AS number,
        CASE WHEN regexp_full_match(r ->> 'tradeYmd', '\d{8}')
            THEN try_strptime(r ->> 'tradeYmd', '%Y%m%d')::DATE END AS date,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [r ->> 'amgo']
        ] AS n
    FROM (SELECT run_utc, network_id, trade_ymd, unnest(records) AS r FROM solar_replies)
)
LEFT JOIN provinces ON solar_name = spelling
QUALIFY bool_and(metro IS NOT NULL) OVER (PARTITION BY run_utc, network_id, trade_ymd)
