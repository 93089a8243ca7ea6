-- uses: solar_period_summary, electricity_monthly_summary
SELECT month_start, metro, total_amgo AS solar_mwh, total_usage / 1000 AS household_mwh,
    solar_mwh / nullif(household_mwh, 0) AS solar_share
FROM (SELECT period_start AS month_start, * FROM solar_period_summary WHERE grain = 'month')
FULL JOIN electricity_monthly_summary USING (month_start, metro)
