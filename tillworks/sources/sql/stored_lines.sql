-- Each stored line with its content, as the first version of its id.
SELECT order_id, ingested_at, 0 AS turn, struct_pack(
    order_id, order_date, customer_id, customer_phone, product_code, product_name, qty_sold, selling_price,
    cost_price, discount_amount, payment_method, order_type, staff_id, notes, source_system) AS content
FROM raw_orders
