-- uses: json_replies
SELECT log AS feed, field,
    count(*) FILTER (kind = 'VARCHAR') AS as_text,
    count(*) FILTER (kind = 'NULL') AS as_null,
    count(*) FILTER (kind NOT IN ('VARCHAR', 'NULL')) AS as_other,
    max(total) - count(*) AS absent,
    min(run_utc) AS first_run_utc, max(run_utc) AS last_run_utc
FROM (
    SELECT log, run_utc, total,
        unnest(json_keys(r)) AS field, unnest(json_type(r, '$.*')) AS kind
    FROM (
        SELECT *, count(*) OVER (PARTITION BY log) AS total
        FROM (SELECT log, run_utc, unnest(records) AS r FROM json_replies)
    )
)
GROUP BY ALL
