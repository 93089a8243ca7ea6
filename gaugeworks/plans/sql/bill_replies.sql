-- Every bill reply, whether it is good, and the list of its items. DuckDB has no XML parser,
-- so a body counts as well-formed if it ends by closing the element that it opens with.
SELECT *,
    CASE WHEN good THEN regexp_extract_all(body, '(?s)<item/>|<item>.*?</item>') ELSE [] END
        AS records
FROM (
    SELECT *,
        coalesce(
            http_status = 200
            AND content_type = 'application/xml'
            AND ends_with(body, '</' || regexp_extract(body, '^(<\?.*?\?>)?\s*<(\w+)>', 2) || '>'),
            false
        ) AS good
    FROM bill_responses
)
