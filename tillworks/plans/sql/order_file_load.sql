-- uses: sheet_rows
-- The order table after the workbooks. A column that a file lacks keeps its earlier value.
SELECT order_id,
    last(order_date ORDER BY turn) AS order_date,
    last(customer_id ORDER BY turn) FILTER (turn = 0 OR place['customer_id'] > 0) AS customer_id,
    last(customer_phone ORDER BY turn) FILTER (turn = 0 OR place['customer_phone'] > 0) AS customer_phone,
    last(product_code ORDER BY turn) AS product_code,
    last(product_name ORDER BY turn) FILTER (turn = 0 OR place['product_name'] > 0) AS product_name,
    last(qty_sold ORDER BY turn) AS qty_sold,
    last(selling_price ORDER BY turn) AS selling_price,
    last(cost_price ORDER BY turn) AS cost_price,
    last(discount_amount ORDER BY turn) AS discount_amount,
    last(payment_method ORDER BY turn) FILTER (turn = 0 OR place['payment_method'] > 0) AS payment_method,
    last(order_type ORDER BY turn) AS order_type,
    last(staff_id ORDER BY turn) FILTER (turn = 0 OR place['staff_id'] > 0) AS staff_id,
    last(notes ORDER BY turn) FILTER (turn = 0 OR place['notes'] > 0) AS notes,
    last(source_system ORDER BY turn) AS source_system
FROM (
    SELECT *, 0 AS turn FROM raw_orders
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY received_at, file_name, row_no) AS turn
    FROM sheet_rows WHERE reason IS NULL
)
GROUP BY order_id
