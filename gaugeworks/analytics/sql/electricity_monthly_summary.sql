-- uses: electricity_by_region
SELECT
    try_strptime(regexp_extract(year_month, '^\d{4}-\d\d?$'), '%Y-%m')::DATE AS month_start,
    metro, iso_code,
    count(*) AS city_rows, sum(house_count)::BIGINT AS households,
    sum(total_usage) AS total_usage, avg(bill) AS avg_bill
FROM electricity_by_region
WHERE metro IS NOT NULL AND month_start IS NOT NULL
GROUP BY ALL
