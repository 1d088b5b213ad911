-- uses: sales_daily
-- The ten best days of the last 90.
SELECT date, (row_number() OVER (ORDER BY total_revenue DESC, date))::INT AS position,
    total_revenue, total_orders
FROM (
    SELECT date, sum(total_revenue) AS total_revenue, sum(total_orders)::BIGINT AS total_orders
    FROM sales_daily WHERE date >= DATE '2026-04-01' GROUP BY ALL
)
QUALIFY position <= 10
