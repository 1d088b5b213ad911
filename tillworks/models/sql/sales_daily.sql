-- uses: stg_orders
-- Sales per day and channel.
SELECT *, {{ 100 * (total_revenue - prev_day_revenue) / prev_day_revenue, 2 }} AS revenue_growth_pct
FROM (
    SELECT order_date_day AS date, order_type, order_year, order_month, count(*) AS total_orders,
        count(DISTINCT customer_id) AS unique_customers, sum(qty_sold) AS total_qty,
        sum(revenue) AS total_revenue, sum(gross_profit) AS total_gross_profit,
        {{ sum(gross_margin_pct) / count(*), 2 }} AS avg_margin_pct,
        {{ sum(revenue) / count(*), 0 }} AS avg_order_value,
        lag(sum(revenue)) OVER (PARTITION BY order_type ORDER BY order_date_day) AS prev_day_revenue
    FROM stg_orders
    GROUP BY order_date_day, order_type, order_year, order_month
)
