-- uses: synced_records, document_lines
-- Every stored and delivered version of an order line.
SELECT order_id AS key, turn, entity_name, due, due_in_full_refresh, poll_no, due_in_its_poll, struct_pack(
    order_id, order_date, customer_id, customer_phone, product_code, product_name, qty_sold, selling_price,
    cost_price, discount_amount, payment_method, order_type, staff_id, notes, source_system) AS content
FROM (
    SELECT *, 0 AS turn, true AS due, true AS due_in_full_refresh FROM raw_orders
    UNION ALL BY NAME
    FROM document_lines NATURAL JOIN synced_records
)
