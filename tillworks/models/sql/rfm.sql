-- uses: rfm_scores, customer_lifetime_value
-- Each customer's segment: the first whose pattern their three scores match.
SELECT customer_id, segment, rfm_code, r_score, f_score, m_score, rfm_total, metrics.order_count, total_qty,
    round(metrics.total_revenue) AS total_revenue, round(total_gross_profit) AS total_gross_profit,
    metrics.avg_order_value, max_order_value, gross_margin_pct, metrics.recency_days,
    metrics.avg_days_between_orders, first_order_date, last_order_date, customer_lifetime_days,
    predicted_clv_2y, revenue_yoy_pct, favorite_product, customer_segment_b2b_b2c, next_best_action,
    m_score >= 4 AND metrics.total_revenue >= 20000000 AS is_vip,
    segment IN ('AT_RISK', 'CANT_LOSE') AS needs_winback, segment = 'NEW_CUSTOMER' AS is_new
FROM customer_metrics metrics
JOIN rfm_scores USING (customer_id)
JOIN customer_lifetime_value USING (customer_id)
JOIN (VALUES
    (1, '5[45][45]', 'CHAMPIONS', 'Thank them and offer new arrivals first'),
    (2, '[45][45][3-5]', 'LOYAL', 'Show the premium range'),
    (3, '51?', 'NEW_CUSTOMER', 'Welcome them and invite a second purchase'),
    (4, '[45][2-5][3-5]', 'POTENTIAL_LOYAL', 'Enrol them in a loyalty reward'),
    (5, '[3-5][2-5][2-5]', 'PROMISING', 'Suggest what goes with their purchases'),
    (6, '[45]11', 'RECENT_LOW_VALUE', 'Introduce the best sellers'),
    (7, '333', 'NEED_ATTENTION', 'Send a small time-limited offer'),
    (8, '[12][45][45]', 'CANT_LOSE', 'Have a manager call them now'),
    (9, '[12][2-5][3-5]', 'AT_RISK', 'Make a personal offer and follow up'),
    (10, '1[2-5]?', 'HIBERNATING', 'Include them in the next big campaign'),
    (11, '11?', 'LOST', 'Reach out only through cheap channels'),
    (12, '*', 'OTHERS', 'Ask what they are looking for')
) segments(turn, pattern, segment, next_best_action) ON rfm_code::VARCHAR GLOB pattern
QUALIFY turn = min(turn) OVER (PARTITION BY customer_id)
