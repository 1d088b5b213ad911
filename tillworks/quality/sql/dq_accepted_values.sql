-- uses: product_seasonality, sales_daily, customer_360, product_performance, inventory_health, demand_forecast
-- The values outside each column's allowed list.
SELECT *
FROM (
    SELECT 'stg_orders', 'order_type', count(DISTINCT order_type), count(*)
        FROM stg_orders
        WHERE order_type NOT IN ('retail', 'wholesale', 'contractor', 'unknown')
    UNION ALL
    SELECT 'stg_orders', 'payment_method', count(DISTINCT payment_method), count(*)
        FROM stg_orders
        WHERE payment_method NOT IN ('Tiền mặt', 'Chuyển khoản', 'Trả góp', 'unknown')
    UNION ALL
    SELECT 'raw_forecast_runs', 'status', count(DISTINCT status), count(*)
        FROM raw_forecast_runs
        WHERE status NOT IN ('RUNNING', 'SUCCESS', 'FAILED')
    UNION ALL
    SELECT 'product_seasonality', 'month', count(DISTINCT month), count(*)
        FROM product_seasonality
        WHERE month NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12)
    UNION ALL
    SELECT 'rfm', 'r_score', count(DISTINCT r_score), count(*)
        FROM rfm
        WHERE r_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'rfm', 'f_score', count(DISTINCT f_score), count(*)
        FROM rfm
        WHERE f_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'rfm', 'm_score', count(DISTINCT m_score), count(*)
        FROM rfm
        WHERE m_score NOT IN (1, 2, 3, 4, 5)
    UNION ALL
    SELECT 'customer_metrics', 'customer_segment_b2b_b2c', count(DISTINCT customer_segment_b2b_b2c), count(*)
        FROM customer_metrics
        WHERE customer_segment_b2b_b2c NOT IN ('B2B', 'B2C')
    UNION ALL
    SELECT 'product_seasonality', 'season_status', count(DISTINCT season_status), count(*)
        FROM product_seasonality
        WHERE season_status NOT IN ('PEAK', 'HIGH', 'NORMAL', 'LOW', 'OFF_SEASON')
    UNION ALL
    SELECT 'rfm', 'segment', count(DISTINCT segment), count(*)
        FROM rfm
        WHERE segment NOT IN ('CHAMPIONS', 'LOYAL', 'NEW_CUSTOMER', 'POTENTIAL_LOYAL', 'PROMISING',
            'RECENT_LOW_VALUE', 'NEED_ATTENTION', 'CANT_LOSE', 'AT_RISK', 'HIBERNATING', 'LOST', 'OTHERS')
    UNION ALL
    SELECT 'customer_360', 'health_status', count(DISTINCT health_status), count(*)
        FROM customer_360
        WHERE health_status NOT IN ('CHURNED', 'AT_RISK', 'WATCHING', 'HEALTHY')
    UNION ALL
    SELECT 'product_performance', 'sales_velocity', count(DISTINCT sales_velocity), count(*)
        FROM product_performance
        WHERE sales_velocity NOT IN ('CHẬM BÁN', 'BÁN CHẠY', 'BÌNH THƯỜNG', 'CHẬM')
    UNION ALL
    SELECT 'inventory_health', 'stock_status', count(DISTINCT stock_status), count(*)
        FROM inventory_health
        WHERE stock_status NOT IN ('HẾT HÀNG', 'SẮP HẾT', 'CẦN NHẬP', 'HÀNG CHẾT', 'CHẬM BÁN', 'BÌNH THƯỜNG')
    UNION ALL
    SELECT 'demand_forecast', 'forecast_trust', count(DISTINCT forecast_trust), count(*)
        FROM demand_forecast
        WHERE forecast_trust NOT IN ('HIGH', 'MEDIUM', 'LOW', 'UNRELIABLE')
    UNION ALL
    SELECT 'demand_forecast', 'stock_alert', count(DISTINCT stock_alert), count(*)
        FROM demand_forecast
        WHERE stock_alert NOT IN ('OUT_OF_STOCK', 'CRITICAL_LOW', 'NEED_REORDER', 'OVERSTOCK', 'ADEQUATE')
) found(model, subject, failures, failing_rows)
