-- uses: solar_replies
SELECT run_utc, network_id, trade_ymd, region_name, count(*) AS records
FROM (
    SELECT *, nullif(r ->> 'regionNm', '') AS region_name
    FROM (SELECT run_utc, network_id, trade_ymd, unnest(records) AS r FROM solar_replies)
)
ANTI JOIN provinces ON solar_name = region_name
GROUP BY ALL
