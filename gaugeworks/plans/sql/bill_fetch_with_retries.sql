-- uses: bill_replies
SELECT run_utc, district_code, search_month, attempt_no AS attempts,
    coalesce(good, false) AS succeeded, http_status, content_type, body
FROM (
    SELECT *, unnest([1, 2, 3]) AS attempt_no
    FROM (SELECT DISTINCT run_utc, district_code, search_month FROM bill_responses)
)
LEFT JOIN (
    SELECT DISTINCT ON (run_utc, district_code, search_month, attempt_no) *
    FROM bill_replies ORDER BY response_id
) USING (run_utc, district_code, search_month, attempt_no)
WHERE good OR attempt_no = 3
QUALIFY attempt_no = min(attempt_no) OVER (PARTITION BY run_utc, district_code, search_month)
