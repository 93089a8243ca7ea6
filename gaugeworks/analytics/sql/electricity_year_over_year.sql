-- uses: electricity_usage_load
WITH months AS (
    SELECT metro, city,
        try_strptime(regexp_extract(year_month, '^\d{4}-\d\d?$'), '%Y-%m')::DATE AS month_start,
        avg(power_use) AS power_use
    FROM electricity_usage_load u
    WHERE metro IS NOT NULL AND city IS NOT NULL AND u.power_use IS NOT NULL
        AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT a.*,
    max(b.power_use) FILTER (date_diff('month', b.month_start, a.month_start) = 12)
        AS power_use_year_before,
    a.power_use / nullif(power_use_year_before, 0) AS year_ratio,
    avg(b.power_use) FILTER (date_diff('month', b.month_start, a.month_start) BETWEEN 0 AND 11)
        AS trailing_12m
FROM months a JOIN months b USING (metro, city)
GROUP BY a.metro, a.city, a.month_start, a.power_use
