-- uses: customer_metrics
-- Each customer's predicted value over two years.
SELECT customer_id, order_count, avg_order_value, avg_days_between_orders,
    if(order_count >= 2 AND avg_days_between_orders > 0, {{ 730 * avg_order_value / avg_days_between_orders, 0 }},
        round(avg_order_value * 1.5)) AS predicted_clv_2y
FROM customer_metrics
