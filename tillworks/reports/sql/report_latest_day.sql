-- uses: sales_daily
-- Revenue and orders on the latest day with sales.
SELECT max(date) AS date, sum(total_revenue) AS total_revenue, sum(total_orders)::BIGINT AS total_orders
FROM (FROM sales_daily QUALIFY date = max(date) OVER ())
