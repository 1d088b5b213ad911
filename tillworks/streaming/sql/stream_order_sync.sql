-- uses: document_lines
-- The order table after all invoice and slip pages.
SELECT order_id, order_date, customer_id, customer_phone, product_code, product_name, qty_sold, selling_price,
    cost_price, discount_amount, payment_method, order_type, staff_id, notes, source_system
FROM (FROM raw_orders UNION ALL BY NAME FROM document_lines)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, record_no DESC) = 1
