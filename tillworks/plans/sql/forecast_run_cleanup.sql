-- What retiring the runs from before May does to each run.
SELECT run_id,
    CASE WHEN run_started_at IS NULL THEN 'orphan' WHEN run_started_at < TIMESTAMP '2026-05-01' THEN 'expired'
        ELSE 'kept' END AS action,
    count(ds) AS rows_before, count(ds) FILTER (run_started_at >= TIMESTAMP '2026-05-01') AS rows_after
FROM raw_forecast_runs FULL JOIN raw_forecast_results USING (run_id)
GROUP BY run_id, run_started_at
