-- uses: stg_orders
-- Each product's totals on each day on which it sold.
SELECT product_code, order_date_day AS ds, sum(qty_sold) AS qty, sum(revenue) AS money, count(*) AS lines
FROM stg_orders WHERE product_code IS NOT NULL
GROUP BY ALL
