-- uses: latest_run
-- The latest run's rows with their percentage errors.
SELECT *,
    if(is_actual AND actual_qty > 0, {{ 100 * abs(yhat::DECIMAL(38,2) - actual_qty) / actual_qty, 2 }}, NULL) AS ape_pct
FROM raw_forecast_results SEMI JOIN latest_run USING (run_id)
