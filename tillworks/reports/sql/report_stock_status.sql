-- uses: inventory_health
-- The number of products in each stock status.
SELECT stock_status, count(*) AS products FROM inventory_health GROUP BY ALL
