-- uses: sales_daily
-- Revenue of the last 30 days, retail and the rest.
SELECT if(order_type = 'retail', 'B2C lẻ', 'B2B sỉ/contractor') AS channel, sum(total_revenue) AS total_revenue
FROM sales_daily WHERE date >= DATE '2026-05-31' GROUP BY ALL
