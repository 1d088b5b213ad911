-- uses: customer_metrics
-- Each customer's churn risk, by the number of limits that their absence exceeds.
SELECT customer_id, order_count, recency_days, usual AS expected_interval_days,
    if(order_count = 1,
        [0.10, 0.25, 0.45, 0.70, 0.90][1 + len([1 FOR days IN [30, 60, 90, 180] IF recency_days > days])],
        [0.05, 0.15, 0.35, 0.55, 0.75, 0.90, 0.97][
            1 + len([1 FOR times IN [0.5, 1.0, 1.5, 2.0, 3.0, 5.0] IF recency_days > times * usual])]
    )::DECIMAL(38,2) AS churn_probability,
    ['HEALTHY', 'WATCHING', 'AT_RISK', 'CHURNED'][1 + (churn_probability >= 0.25)::INT
        + (churn_probability >= 0.50)::INT + (churn_probability >= 0.85)::INT] AS health_status,
    last_order_date + to_seconds((usual * 86400)::BIGINT) AS expected_next_order_date,
    greatest(recency_days - usual, 0) AS days_overdue
FROM (SELECT *, ifnull(avg_days_between_orders, 90) AS usual FROM customer_metrics)
