-- uses: json_replies
SELECT log AS feed, run_utc, network_id, trade_ymd,
    count(*) FILTER (good) AS pages_received,
    sum(len(records))::BIGINT AS records_received,
    max(TRY_CAST(total_count AS BIGINT)) AS records_announced
FROM (
    SELECT DISTINCT ON (log, run_utc, network_id, trade_ymd, page_no) *
    FROM json_replies
    WHERE log IN ('air', 'water', 'solar')
    ORDER BY good DESC, response_id
)
GROUP BY ALL
HAVING records_announced IS DISTINCT FROM records_received
