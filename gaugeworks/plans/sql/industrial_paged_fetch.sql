-- uses: industrial_replies
WITH service AS (
    SELECT DISTINCT ON (feed, run_utc, fltplt, page_no) *,
        TRY_CAST(total_count AS DOUBLE) AS total, TRY_CAST(page_size AS DOUBLE) AS size
    FROM industrial_replies WHERE good ORDER BY response_id
), counted AS (
    SELECT feed, run_utc, fltplt,
        CASE WHEN total > 0 AND size > 0 THEN ceil(total / size) ELSE 1 END::INTEGER AS pages
    FROM (SELECT DISTINCT feed, run_utc, fltplt FROM industrial_responses)
    LEFT JOIN (FROM service WHERE page_no = 1) USING (feed, run_utc, fltplt)
)
SELECT feed, run_utc, fltplt, page_no, pages, response_id, len(records) AS records
FROM (SELECT *, unnest(generate_series(1, pages))::INTEGER AS page_no FROM counted)
LEFT JOIN service USING (feed, run_utc, fltplt, page_no)
