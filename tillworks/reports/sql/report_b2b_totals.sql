-- uses: sales_daily
-- Business revenue and orders of the last 30 days.
SELECT ifnull(sum(total_revenue), 0) AS total_revenue, ifnull(sum(total_orders), 0)::BIGINT AS total_orders
FROM sales_daily WHERE date >= DATE '2026-05-31' AND order_type IN ('wholesale', 'contractor')
