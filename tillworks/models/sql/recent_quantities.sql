-- uses: stg_orders
-- Each product's quantities of the last 30 and 90 days, and its last sale.
SELECT product_code, sum(if(age <= 30, qty_sold, 0)) AS qty_30d, sum(if(age <= 90, qty_sold, 0)) AS qty_90d,
    max(order_date_day) AS last_sale_date, min(age)::INT AS days_since_last_sale
FROM (SELECT *, DATE '2026-06-30' - order_date_day AS age FROM stg_orders WHERE product_code IS NOT NULL)
GROUP BY product_code
