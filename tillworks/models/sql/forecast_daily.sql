-- uses: latest_results, stg_products, product_seasonality, latest_stock
-- The latest run day by day.
SELECT product_code, ds, run_id, yhat AS forecast_qty, yhat_lower AS forecast_qty_lower,
    yhat_upper AS forecast_qty_upper, yhat_upper::DECIMAL(38,2) - yhat_lower AS confidence_width,
    is_actual, actual_qty, ape_pct, product_name, category_l1, ifnull(seasonal_index, 1) AS seasonal_index,
    ifnull(season_status, 'NORMAL') AS season_status, ifnull(qty_on_hand, 0)::DECIMAL(10,2) AS current_stock_qty
FROM (SELECT *, month(ds) AS month FROM latest_results)
LEFT JOIN stg_products USING (product_code)
LEFT JOIN latest_stock USING (product_code)
LEFT JOIN product_seasonality USING (product_code, month)
