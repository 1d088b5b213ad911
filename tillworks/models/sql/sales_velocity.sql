-- uses: recent_quantities
-- Each product's average daily sales.
SELECT product_code, qty_30d::DOUBLE / 30 AS avg_daily_sales_30d, qty_90d::DOUBLE / 90 AS avg_daily_sales_90d,
    last_sale_date, days_since_last_sale
FROM recent_quantities
