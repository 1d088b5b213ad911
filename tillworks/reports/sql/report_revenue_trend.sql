-- uses: sales_daily
-- Daily revenue of the last 30 days.
SELECT date, sum(total_revenue) AS total_revenue FROM sales_daily WHERE date >= DATE '2026-05-31' GROUP BY ALL
