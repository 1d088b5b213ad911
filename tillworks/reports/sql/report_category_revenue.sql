-- uses: product_performance
-- Revenue by top-level category.
SELECT ifnull(category_l1, 'Khác') AS category, sum(total_revenue) AS total_revenue
FROM product_performance GROUP BY ALL
