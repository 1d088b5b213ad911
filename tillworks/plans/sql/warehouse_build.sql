-- uses: product_seasonality, sales_daily, customer_360, product_performance, inventory_health, demand_forecast
-- Each model's row count and control total.
SELECT model, row_count, ifnull(total, 0)::DECIMAL(38,4) AS control_total
FROM (
    SELECT 'stg_orders', count(*), sum(revenue)::DECIMAL(38,4) FROM stg_orders
    UNION ALL SELECT 'stg_products', count(*), sum(list_price)::DECIMAL(38,4) FROM stg_products
    UNION ALL SELECT 'customer_metrics', count(*), sum(total_revenue)::DECIMAL(38,4) FROM customer_metrics
    UNION ALL SELECT 'demand_history', count(*), sum(qty_sold)::DECIMAL(38,4) FROM demand_history
    UNION ALL SELECT 'product_seasonality', count(*), sum(seasonal_index)::DECIMAL(38,4) FROM product_seasonality
    UNION ALL SELECT 'sales_daily', count(*), sum(total_revenue)::DECIMAL(38,4) FROM sales_daily
    UNION ALL SELECT 'rfm', count(*), sum(rfm_total)::DECIMAL(38,4) FROM rfm
    UNION ALL SELECT 'customer_360', count(*), sum(crm_priority_score)::DECIMAL(38,4) FROM customer_360
    UNION ALL SELECT 'product_performance', count(*), sum(total_revenue)::DECIMAL(38,4) FROM product_performance
    UNION ALL SELECT 'inventory_health', count(*), sum(qty_available)::DECIMAL(38,4) FROM inventory_health
    UNION ALL SELECT 'demand_forecast', count(*), sum(suggested_reorder_qty)::DECIMAL(38,4) FROM demand_forecast
) totals(model, row_count, total)
