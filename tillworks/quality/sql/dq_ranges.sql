-- uses: customer_360, demand_forecast
-- The rows that break the range rules.
SELECT *
FROM (
    SELECT 'stg_orders', 'revenue', count(*),
        count(*) FILTER (revenue < 0)
    FROM stg_orders
    UNION ALL
    SELECT 'stg_orders', 'gross_margin_pct', count(*),
        count(*) FILTER (gross_margin_pct NOT BETWEEN -10 AND 80)
    FROM stg_orders
    UNION ALL
    SELECT 'rfm', 'scores', count(*),
        count(*) FILTER (least(r_score, f_score, m_score) < 1 OR greatest(r_score, f_score, m_score) > 5)
    FROM rfm
    UNION ALL
    SELECT 'customer_360', 'churn_probability', count(*),
        count(*) FILTER (churn_probability NOT BETWEEN 0 AND 1)
    FROM customer_360
    UNION ALL
    SELECT 'demand_forecast', 'suggested_reorder_qty', count(*),
        count(*) FILTER (suggested_reorder_qty < 0)
    FROM demand_forecast
) found(model, subject, checked_rows, failures)
