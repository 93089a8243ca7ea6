-- uses: water_replies
SELECT
    CASE WHEN regexp_full_match(t, '\d{10}') AND t[9:10] <= '24'
        THEN try_strptime(t[:8], '%Y%m%d') + to_hours(TRY_CAST(t[9:10] AS INTEGER))
    END AS datetime,
    nullif(r ->> 'fcltyAddr', '') AS faculty_addr,
    nullif(r ->> 'fcltyMngNm', '') AS faculty_name,
    nullif(r ->> 'fcltyMngNo', '') AS faculty_code,
    n[1] AS cl, n[2] AS ph, n[3] AS tb,
    date_trunc('hour', run_utc + INTERVAL 9 HOUR) AS batch_hour
FROM (
    SELECT *, r ->> 'occrrncDt' AS t,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [r ->> 'clVal', r ->> 'phVal', r ->> 'tbVal']
        ] AS n
    FROM (SELECT run_utc, unnest(records) AS r FROM water_replies)
)
