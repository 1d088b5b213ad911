-- Each row of the order batches once, with its place in the order of arrival and its content.
SELECT *, row_number() OVER (ORDER BY received_at, batch_id, row_no) AS turn, struct_pack(
    order_id, order_date, customer_id, customer_phone, product_code, product_name, qty_sold, selling_price,
    cost_price, discount_amount, payment_method, order_type, staff_id, notes, source_system) AS content
FROM (SELECT DISTINCT * FROM order_batches)
