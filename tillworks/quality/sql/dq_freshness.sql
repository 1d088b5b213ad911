-- Whether the last successful forecast run is at most 14 days old.
SELECT max(run_finished_at) FILTER (status = 'SUCCESS') AS last_successful_run,
    (DATE '2026-06-30' - last_successful_run::DATE)::INT AS days_ago, (days_ago > 14) IS NOT TRUE AS passed
FROM raw_forecast_runs
