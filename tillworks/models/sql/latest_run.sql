-- The successful forecast run that finished last.
SELECT last(run_id ORDER BY run_finished_at, run_id) AS run_id
FROM raw_forecast_runs WHERE status = 'SUCCESS' AND run_finished_at IS NOT NULL
