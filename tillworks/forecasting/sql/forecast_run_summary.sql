-- uses: latest_run
-- The stored runs compared.
SELECT run_id, status, ifnull(sum(days), 0)::BIGINT AS result_rows, count(product_code) AS sku_count,
    count(mape) AS sku_scored, avg(mape) AS avg_mape,
    run_id IS NOT DISTINCT FROM (SELECT run_id FROM latest_run) AS is_latest
FROM raw_forecast_runs
LEFT JOIN (
    SELECT run_id, product_code, count(*) AS days, if(count(error) >= 10, avg(error), NULL) AS mape
    FROM (
        SELECT *, if(is_actual AND actual_qty > 0, 100 * abs(yhat - actual_qty) / actual_qty, NULL) AS error
        FROM raw_forecast_results
    )
    GROUP BY ALL
) USING (run_id)
GROUP BY run_id, status
