-- uses: stg_orders, stg_products
-- Each product's last 90 days.
SELECT product_code, product_name, category_l1, category_l2, brand, sold.* EXCLUDE (product_code),
    rank() OVER (ORDER BY -total_revenue) AS revenue_rank,
    rank() OVER (ORDER BY -total_qty_sold) AS qty_rank,
    rank() OVER (ORDER BY -total_gross_profit) AS profit_rank,
    if(days_since_last_sale > 60, 'CHẬM BÁN',
        if(avg_daily_qty >= 1, 'BÁN CHẠY', if(avg_daily_qty >= 0.3, 'BÌNH THƯỜNG', 'CHẬM'))) AS sales_velocity
FROM (
    SELECT product_code, count(*) AS total_orders, sum(qty_sold) AS total_qty_sold,
        sum(revenue) AS total_revenue, sum(gross_profit) AS total_gross_profit,
        {{ sum(gross_margin_pct) / count(*), 2 }} AS avg_margin_pct,
        min(order_date_day) AS first_sale_date, max(order_date_day) AS last_sale_date,
        (DATE '2026-06-30' - last_sale_date)::INT AS days_since_last_sale,
        {{ total_qty_sold / 90, 2 }} AS avg_daily_qty
    FROM stg_orders
    WHERE order_date_day >= DATE '2026-06-30' - 90
    GROUP BY product_code
) sold
LEFT JOIN stg_products USING (product_code)
