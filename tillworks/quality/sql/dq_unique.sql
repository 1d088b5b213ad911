-- uses: product_seasonality, sales_daily, customer_360, product_performance, inventory_health, demand_forecast
-- The repeated keys of each table and model.
SELECT model, subject, ifnull(len(copies), 0) AS failures,
    ifnull(list_sum(copies) - len(copies), 0)::BIGINT AS surplus_rows
FROM (
    SELECT 'raw_orders', 'order_id', list(n) FILTER (n > 1)
        FROM (SELECT count(order_id) AS n FROM raw_orders GROUP BY order_id)
    UNION ALL SELECT 'order_batches', 'order_id', list(n) FILTER (n > 1)
        FROM (SELECT count(order_id) AS n FROM order_batches GROUP BY order_id)
    UNION ALL SELECT 'stg_orders', 'order_line_key', list(n) FILTER (n > 1)
        FROM (SELECT count(order_line_key) AS n FROM stg_orders GROUP BY order_line_key)
    UNION ALL SELECT 'raw_products', 'product_code', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM raw_products GROUP BY product_code)
    UNION ALL SELECT 'stg_products', 'product_code', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM stg_products GROUP BY product_code)
    UNION ALL SELECT 'product_performance', 'product_code', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM product_performance GROUP BY product_code)
    UNION ALL SELECT 'inventory_health', 'product_code', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM inventory_health GROUP BY product_code)
    UNION ALL SELECT 'demand_forecast', 'product_code', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM demand_forecast GROUP BY product_code)
    UNION ALL SELECT 'raw_customers', 'customer_id', list(n) FILTER (n > 1)
        FROM (SELECT count(customer_id) AS n FROM raw_customers GROUP BY customer_id)
    UNION ALL SELECT 'customer_metrics', 'customer_id', list(n) FILTER (n > 1)
        FROM (SELECT count(customer_id) AS n FROM customer_metrics GROUP BY customer_id)
    UNION ALL SELECT 'rfm', 'customer_id', list(n) FILTER (n > 1)
        FROM (SELECT count(customer_id) AS n FROM rfm GROUP BY customer_id)
    UNION ALL SELECT 'customer_360', 'customer_id', list(n) FILTER (n > 1)
        FROM (SELECT count(customer_id) AS n FROM customer_360 GROUP BY customer_id)
    UNION ALL SELECT 'raw_forecast_runs', 'run_id', list(n) FILTER (n > 1)
        FROM (SELECT count(run_id) AS n FROM raw_forecast_runs GROUP BY run_id)
    UNION ALL SELECT 'demand_history', 'product_code,ds', list(n) FILTER (n > 1)
        FROM (SELECT count(product_code) AS n FROM demand_history GROUP BY product_code, ds)
    UNION ALL SELECT 'order_batches', 'batch_id,row_no', list(n) FILTER (n > 1)
        FROM (SELECT count(batch_id) AS n FROM order_batches GROUP BY batch_id, row_no)
    UNION ALL SELECT 'feed_pages', 'page_id', list(n) FILTER (n > 1)
        FROM (SELECT count(page_id) AS n FROM feed_pages GROUP BY page_id)
) keys(model, subject, copies)
