-- uses: bill_runs
SELECT * EXCLUDE (run_utc) FROM bill_runs QUALIFY run_utc = max(run_utc) OVER ()
