-- uses: product_performance
-- The 20 slow sellers that have gone longest without a sale.
SELECT (row_number() OVER (ORDER BY days_since_last_sale DESC, product_code NULLS LAST))::INT AS position,
    product_code, product_name, category_l1, sales_velocity, total_qty_sold, days_since_last_sale, total_revenue
FROM product_performance
WHERE sales_velocity IN ('CHẬM', 'CHẬM BÁN')
QUALIFY position <= 20
