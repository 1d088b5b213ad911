-- uses: known_customer_lines, purchase_intervals, customer_preferences
-- Each customer's last year, compared with the year before.
SELECT customer_id, (DATE '2026-06-30' - last_order_date)::INT AS recency_days, order_count, total_revenue,
    active_days, total_qty, total_gross_profit,
    {{ total_revenue / order_count, 0 }} AS avg_order_value,
    max_order_value, first_order_date, last_order_date,
    (last_order_date - first_order_date + 1)::INT AS customer_lifetime_days,
    avg_days_between_orders, stddev_days_between_orders,
    if(total_revenue > 0, {{ 100 * total_gross_profit / total_revenue, 2 }}, 0) AS gross_margin_pct,
    ifnull(earlier_lines, 0) AS prev_order_count, ifnull(earlier_revenue, 0) AS prev_total_revenue,
    if(earlier_revenue > 0, {{ 100 * (total_revenue - earlier_revenue) / earlier_revenue, 2 }}, NULL)
        AS revenue_yoy_pct,
    customer_preferences.* EXCLUDE (customer_id)
FROM (
    SELECT customer_id, count(*) AS order_count, sum(revenue) AS total_revenue, sum(qty_sold) AS total_qty,
        sum(gross_profit) AS total_gross_profit, round(max(revenue))::DECIMAL(38,0) AS max_order_value,
        min(order_date_day) AS first_order_date, max(order_date_day) AS last_order_date
    FROM known_customer_lines GROUP BY customer_id
)
JOIN purchase_intervals USING (customer_id)
JOIN customer_preferences USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS earlier_lines, sum(revenue) AS earlier_revenue
    FROM stg_orders WHERE DATE '2026-06-30' - order_date_day BETWEEN 366 AND 730 GROUP BY customer_id
) USING (customer_id)
