-- uses: synced_records, product_map
-- Every stored and delivered version of a product.
SELECT product_code AS key, turn, entity_name, due, due_in_full_refresh, poll_no, due_in_its_poll, struct_pack(
    product_code, product_name, category_l1, category_l2, brand, unit, cost_price, list_price,
    supplier_code, is_active) AS content
FROM (
    SELECT *, 0 AS turn, true AS due, true AS due_in_full_refresh FROM raw_products
    UNION ALL BY NAME
    FROM product_map NATURAL JOIN synced_records
)
