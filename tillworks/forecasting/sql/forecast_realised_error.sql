-- uses: product_days
-- Past predictions against real sales.
SELECT run_id, product_code, count(*) AS day_count, sum(yhat) AS forecast_qty, sum(sold) AS sold_qty,
    avg(abs(yhat - sold)) AS mean_abs_error,
    if(count(qty) >= 10, avg(100 * abs(yhat - qty) / qty), NULL) AS mape,
    count(*) FILTER (yhat_lower <= sold AND sold <= yhat_upper) AS days_in_interval
FROM (SELECT *, ifnull(qty, 0) AS sold FROM raw_forecast_results LEFT JOIN product_days USING (product_code, ds))
WHERE run_id IN (SELECT run_id FROM raw_forecast_runs WHERE status = 'SUCCESS')
    AND is_actual IS FALSE AND yhat IS NOT NULL AND ds <= DATE '2026-06-30'
GROUP BY run_id, product_code
