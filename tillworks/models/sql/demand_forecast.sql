-- uses: forecast_trust, stg_products, latest_stock
-- The forecast mart.
SELECT product_code, product_name, category_l1, category_l2, brand, list_price,
    ifnull(qty_on_hand, 0)::DECIMAL(10,2) AS current_stock_qty, demand.* EXCLUDE (product_code),
    ceil(greatest(forecast_qty_30d - current_stock_qty, 0))::BIGINT AS suggested_reorder_qty,
    ceil(greatest(forecast_upper_30d - current_stock_qty, 0))::BIGINT AS safety_reorder_qty,
    if(forecast_qty_30d > 0, {{ 30 * current_stock_qty / forecast_qty_30d, 0 }}::BIGINT, NULL) AS days_of_stock,
    backtest_mape_pct, forecast_trust,
    ['OUT_OF_STOCK', 'CRITICAL_LOW', 'NEED_REORDER', 'OVERSTOCK', 'ADEQUATE'][list_position([
        current_stock_qty = 0 AND forecast_qty_30d > 0, current_stock_qty < 0.3 * forecast_qty_30d,
        current_stock_qty < forecast_qty_30d, current_stock_qty > 1.5 * forecast_qty_90d, true], true)] AS stock_alert
FROM (
    SELECT product_code,
        ifnull(sum(yhat) FILTER (ahead BETWEEN 0 AND 30), 0) AS forecast_qty_30d,
        ifnull(sum(yhat) FILTER (ahead BETWEEN 0 AND 60), 0) AS forecast_qty_60d,
        ifnull(sum(yhat) FILTER (ahead BETWEEN 0 AND 90), 0) AS forecast_qty_90d,
        ifnull(sum(yhat_upper) FILTER (ahead BETWEEN 0 AND 30), 0) AS forecast_upper_30d
    FROM (SELECT *, if(NOT is_actual, ds - DATE '2026-06-30', NULL) AS ahead FROM latest_results)
    GROUP BY product_code
) demand
JOIN forecast_trust USING (product_code)
LEFT JOIN stg_products USING (product_code)
LEFT JOIN latest_stock USING (product_code)
