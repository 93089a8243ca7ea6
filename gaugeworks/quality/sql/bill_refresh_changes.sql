-- uses: bill_runs
WITH versions AS (
    SELECT DISTINCT * EXCLUDE (run_utc), dense_rank() OVER (ORDER BY run_utc DESC) AS age
    FROM bill_runs
    QUALIFY age <= 2
), marked AS (
    SELECT *, count(DISTINCT age) OVER (PARTITION BY year_month, district_code) = 2 AS in_both
    FROM versions
), newer AS (
    SELECT * EXCLUDE (age) FROM marked WHERE age = 1
), older AS (
    SELECT * EXCLUDE (age) FROM marked WHERE age = 2
)
SELECT if(in_both, 'revised_to', 'added') AS change, * EXCLUDE (in_both)
FROM (FROM newer EXCEPT FROM older)
UNION ALL
SELECT if(in_both, 'revised_from', 'removed'), * EXCLUDE (in_both)
FROM (FROM older EXCEPT FROM newer)
