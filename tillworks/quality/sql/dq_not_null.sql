-- uses: product_seasonality, sales_daily, customer_360, product_performance, inventory_health, demand_forecast
-- The nulls in each column that must be filled.
SELECT model, subject, checked_rows, checked_rows - filled AS failures
FROM (
    SELECT 'raw_orders' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT order_id, order_date, qty_sold, selling_price FROM raw_orders)
    UNION ALL BY NAME SELECT 'raw_products' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code FROM raw_products)
    UNION ALL BY NAME SELECT 'raw_customers' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT customer_id FROM raw_customers)
    UNION ALL BY NAME SELECT 'raw_forecast_runs' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT run_id FROM raw_forecast_runs)
    UNION ALL BY NAME SELECT 'raw_forecast_results' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT run_id, product_code, ds FROM raw_forecast_results)
    UNION ALL BY NAME SELECT 'stg_orders' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT order_line_key, order_id, order_date, product_code, qty_sold, revenue FROM stg_orders)
    UNION ALL BY NAME SELECT 'stg_products' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code, list_price, cost_price FROM stg_products)
    UNION ALL BY NAME SELECT 'customer_metrics' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT customer_id, order_count, total_revenue, recency_days FROM customer_metrics)
    UNION ALL BY NAME SELECT 'demand_history' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code, ds, qty_sold FROM demand_history)
    UNION ALL BY NAME SELECT 'product_seasonality' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code, month, seasonal_index FROM product_seasonality)
    UNION ALL BY NAME SELECT 'sales_daily' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT date, total_revenue, total_orders FROM sales_daily)
    UNION ALL BY NAME SELECT 'rfm' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT customer_id, segment, r_score, f_score, m_score, predicted_clv_2y FROM rfm)
    UNION ALL BY NAME SELECT 'customer_360' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT customer_id, health_status, engagement_score, churn_probability, crm_priority_score
            FROM customer_360)
    UNION ALL BY NAME SELECT 'product_performance' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code FROM product_performance)
    UNION ALL BY NAME SELECT 'demand_forecast' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code, forecast_qty_30d, forecast_qty_90d, suggested_reorder_qty
            FROM demand_forecast)
    UNION ALL BY NAME SELECT 'inventory_health' AS model, count(*) AS checked_rows, count(COLUMNS(*))
        FROM (SELECT product_code, stock_status, qty_on_hand FROM inventory_health)
) UNPIVOT (filled FOR subject IN (COLUMNS(* EXCLUDE (model, checked_rows))))
