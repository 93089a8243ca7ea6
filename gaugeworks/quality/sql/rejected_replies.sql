-- uses: json_replies, bill_replies
SELECT log AS feed, response_id, run_utc, http_status,
    CASE WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN log = 'bill' AND content_type IS DISTINCT FROM 'application/xml' THEN 'not_xml'
        WHEN NOT good THEN 'malformed'
        ELSE 'empty'
    END AS reason
FROM (
    SELECT * REPLACE (len(records) AS records) FROM json_replies
    UNION ALL BY NAME SELECT 'bill' AS log, * REPLACE (len(records) AS records) FROM bill_replies
)
WHERE records = 0
