-- uses: sales_daily
-- Daily consumer and business revenue of the last 90 days.
SELECT date, if(order_type = 'retail', 'B2C', 'B2B') AS channel, sum(total_revenue) AS total_revenue
FROM sales_daily WHERE date >= DATE '2026-04-01' GROUP BY ALL
