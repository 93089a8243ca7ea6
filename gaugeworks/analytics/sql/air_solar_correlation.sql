-- uses: air_period_summary, solar_period_summary
SELECT metro, days,
    CASE WHEN sound THEN r END AS correlation,
    CASE WHEN sound THEN b END AS slope,
    CASE WHEN sound THEN a END AS intercept
FROM (
    SELECT metro, count(*) AS days,
        count(*) >= 3 AND count(DISTINCT avg_pm25) > 1 AND count(DISTINCT total_amgo) > 1 AS sound,
        corr(total_amgo, avg_pm25) AS r,
        regr_slope(total_amgo, avg_pm25) AS b,
        regr_intercept(total_amgo, avg_pm25) AS a
    FROM air_period_summary JOIN solar_period_summary USING (grain, period_start, metro)
    WHERE grain = 'day' AND avg_pm25 IS NOT NULL AND total_amgo IS NOT NULL
    GROUP BY metro
)
