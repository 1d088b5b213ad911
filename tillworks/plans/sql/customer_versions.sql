-- uses: synced_records, customer_map
-- Every stored and delivered version of a customer.
SELECT customer_id AS key, turn, entity_name, due, due_in_full_refresh, poll_no, due_in_its_poll, struct_pack(
    customer_id, customer_name, phone, address, customer_type, first_order_date) AS content
FROM (
    SELECT *, 0 AS turn, true AS due, true AS due_in_full_refresh FROM raw_customers
    UNION ALL BY NAME
    FROM customer_map NATURAL JOIN synced_records
)
