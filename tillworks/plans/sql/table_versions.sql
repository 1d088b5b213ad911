-- uses: order_versions, product_versions, customer_versions, stock_versions
-- The versions of the rows of all four synced tables, with their content as text.
SELECT 'raw_orders' AS table_name, * REPLACE (to_json(content)::VARCHAR AS content) FROM order_versions
UNION ALL BY NAME
SELECT 'raw_products' AS table_name, * REPLACE (to_json(content)::VARCHAR AS content) FROM product_versions
UNION ALL BY NAME
SELECT 'raw_customers' AS table_name, * REPLACE (to_json(content)::VARCHAR AS content) FROM customer_versions
UNION ALL BY NAME
SELECT 'raw_inventory' AS table_name, * REPLACE (to_json(content)::VARCHAR AS content),
    if(turn > 0, 'inventory', NULL) AS entity_name
FROM stock_versions
