-- uses: inventory_health
-- The 20 products that most urgently need reordering.
SELECT product_code, (row_number() OVER (ORDER BY days_of_stock NULLS FIRST, product_code))::INT AS position,
    product_name, qty_on_hand, days_of_stock, avg_daily_sales_30d, stock_status
FROM inventory_health
WHERE need_reorder
QUALIFY position <= 20
