-- uses: air_replies
SELECT
    CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d 24:00')
        THEN try_strptime(t[:10], '%Y-%m-%d') + INTERVAL 1 DAY
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d') AND t[12:13] < '24'
        THEN try_strptime(t, '%Y-%m-%d %H:%M')
    END AS datetime,
    p.metro,
    nullif(r ->> 'stationName', '') AS station_name,
    nullif(r ->> 'stationCode', '') AS station_code,
    n[1] AS so2, n[2] AS co, n[3] AS o3, n[4] AS no2, n[5] AS pm10, n[6] AS pm25,
    date_trunc('hour', run_utc + INTERVAL 9 HOUR) AS batch_hour
FROM (
    SELECT *, r ->> 'dataTime' AS t, r ->> 'sidoName' AS spelling,
        [
            CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(x AS DOUBLE) END
            FOR x IN [r ->> 'so2Value', r ->> 'coValue', r ->> 'o3Value',
                      r ->> 'no2Value', r ->> 'pm10Value', r ->> 'pm25Value']
        ] AS n
    FROM (SELECT run_utc, unnest(records) AS r FROM air_replies)
)
LEFT JOIN provinces p ON p.air_name = spelling
