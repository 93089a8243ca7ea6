-- uses: bill_replies
SELECT district_code, search_month,
    count(DISTINCT attempt_no) AS attempts, coalesce(bool_or(good), false) AS answered
FROM (SELECT district_code, unnest(range(202301, 202313))::VARCHAR AS search_month FROM districts)
LEFT JOIN (FROM bill_replies QUALIFY run_utc = max(run_utc) OVER ())
    USING (district_code, search_month)
GROUP BY ALL
