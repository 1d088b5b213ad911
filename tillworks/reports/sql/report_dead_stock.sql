-- uses: inventory_health
-- The 20 largest dead stocks.
SELECT product_code, (row_number() OVER (ORDER BY qty_on_hand DESC, product_code))::INT AS position,
    product_name, category_l1, qty_on_hand, days_since_last_sale, last_sale_date
FROM inventory_health
WHERE stock_status = 'HÀNG CHẾT'
QUALIFY position <= 20
