-- uses: electricity_runs
SELECT * EXCLUDE (run_utc) FROM electricity_runs QUALIFY run_utc = max(run_utc) OVER ()
