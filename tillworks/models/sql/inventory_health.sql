-- uses: latest_stock, recent_quantities, stg_products
-- The latest stock against selling speed.
SELECT *,
    ['HẾT HÀNG', 'SẮP HẾT', 'CẦN NHẬP', 'HÀNG CHẾT', 'CHẬM BÁN', 'BÌNH THƯỜNG'][list_position([
        qty_on_hand = 0, days_of_stock < 7, days_of_stock < 14, qty_on_hand > 0 AND days_since_last_sale > 180,
        qty_on_hand > 0 AND days_since_last_sale > 60, true], true)] AS stock_status,
    if(qty_on_hand = 0, true, days_of_stock < 14) AS need_reorder
FROM (
    SELECT product_code, product_name, category_l1, brand, snapshot_date, qty_on_hand, qty_reserved,
        qty_on_hand::DECIMAL(38,2) - ifnull(qty_reserved, 0) AS qty_available,
        ifnull(qty_30d, 0)::DOUBLE / 30 AS avg_daily_sales_30d,
        ifnull(qty_90d, 0)::DOUBLE / 90 AS avg_daily_sales_90d,
        last_sale_date, ifnull(days_since_last_sale, 999) AS days_since_last_sale,
        {{ 30 * qty_on_hand / qty_30d, 0 }}::BIGINT AS days_of_stock
    FROM latest_stock LEFT JOIN recent_quantities USING (product_code) LEFT JOIN stg_products USING (product_code)
)
