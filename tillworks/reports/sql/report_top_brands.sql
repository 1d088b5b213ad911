-- uses: product_performance
-- The ten brands with the highest revenue.
SELECT brand, (row_number() OVER (ORDER BY total_revenue DESC, brand))::INT AS position,
    total_revenue
FROM (
    SELECT ifnull(brand, 'Không rõ') AS brand, sum(total_revenue) AS total_revenue
    FROM product_performance GROUP BY 1
)
QUALIFY position <= 10
