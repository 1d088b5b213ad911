-- uses: rfm, customer_churn
-- The full customer mart.
SELECT customer_id, segment, health_status, rfm_code, r_score, f_score, m_score, rfm_total,
    (10 * (r_score + m_score) + 5 * f_score + 1) // 2 AS engagement_score, churn_probability,
    [100, 80, 70, 65, 50, 35, 30, 10][list_position([
        is_vip AND health_status IN ('AT_RISK', 'WATCHING'), is_vip AND health_status = 'HEALTHY',
        m_score >= 4 AND health_status = 'CHURNED', is_new AND m_score >= 3, health_status = 'AT_RISK',
        is_new, health_status = 'HEALTHY', true], true)] AS crm_priority_score,
    order_count, total_revenue, total_gross_profit, avg_order_value, max_order_value, gross_margin_pct,
    recency_days, expected_interval_days, days_overdue, expected_next_order_date, rfm.avg_days_between_orders,
    stddev_days_between_orders, first_order_date, last_order_date, customer_lifetime_days, predicted_clv_2y,
    revenue_yoy_pct, customer_segment_b2b_b2c, favorite_product, next_best_action, is_vip, is_new, needs_winback
FROM rfm
JOIN customer_churn USING (customer_id, order_count, recency_days)
JOIN purchase_intervals USING (customer_id)
