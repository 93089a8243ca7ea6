-- uses: electricity_replies
SELECT n.network_id, p.metro_cd, year(m)::INTEGER AS req_year, month(m)::INTEGER AS req_month,
    EXISTS (
        FROM electricity_replies r
        WHERE r.good AND r.run_utc = (SELECT max(run_utc) FROM electricity_responses)
            AND r.network_id = n.network_id AND r.metro_cd = p.metro_cd
            AND r.req_year = year(m) AND r.req_month = month(m)
    ) AS answered
FROM (SELECT DISTINCT network_id FROM electricity_responses) n,
    provinces p,
    generate_series(DATE '2021-01-01', DATE '2024-03-01', INTERVAL 1 MONTH) AS calendar(m)
