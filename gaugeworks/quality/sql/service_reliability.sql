-- uses: json_replies, bill_replies
SELECT log AS feed, run_utc::DATE AS run_date, count(*) AS pages, sum(n)::BIGINT AS attempts,
    count(*) FILTER (at_once) AS good_at_once,
    count(*) FILTER (ever AND NOT at_once) AS good_after_retry,
    count(*) FILTER (NOT ever) AS lost
FROM (
    SELECT log, run_utc, network_id, metro_cd, req_year, req_month, district_code, search_month,
        trade_ymd, feed, fltplt, page_no,
        count(DISTINCT attempt_no) AS n, bool_or(good AND attempt_no = 1) AS at_once,
        bool_or(good) AS ever
    FROM (
        SELECT * EXCLUDE (records) FROM json_replies
        UNION ALL BY NAME SELECT 'bill' AS log, * EXCLUDE (records) FROM bill_replies
    )
    GROUP BY ALL
)
GROUP BY log, run_date
