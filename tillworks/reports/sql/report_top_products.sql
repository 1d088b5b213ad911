-- uses: product_performance
-- The top ten products by revenue and by quantity.
SELECT measure, product_code, product_rank, product_name, total_revenue, total_qty_sold
FROM product_performance UNPIVOT (product_rank FOR measure IN (revenue_rank AS revenue, qty_rank AS quantity))
WHERE product_rank <= 10
