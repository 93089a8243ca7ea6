-- Every air reply, whether it is good, and the list of its records.
SELECT * EXCLUDE (doc, node),
    doc IS NOT NULL AS good,
    doc ->> '$.response.body.totalCount' AS total_count,
    doc ->> '$.response.body.numOfRows' AS page_size,
    CASE json_type(node)
        WHEN 'OBJECT' THEN [node]
        WHEN 'ARRAY' THEN [x FOR x IN json_extract(node, '$[*]') IF json_type(x) = 'OBJECT']
        ELSE []
    END AS records
FROM (
    SELECT *, json_extract(doc, '$.response.body.items') AS node
    FROM (
        SELECT * EXCLUDE (body),
            CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
        FROM air_responses
    )
)
