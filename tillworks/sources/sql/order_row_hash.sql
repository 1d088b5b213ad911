-- The content hash of every stored line.
SELECT order_id, md5(array_to_string([coalesce(text, 'nan') FOR text IN [
    order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S'), customer_id, customer_phone, product_code,
    product_name, qty_sold::VARCHAR, selling_price::VARCHAR, cost_price::VARCHAR, discount_amount::VARCHAR,
    payment_method, order_type, staff_id, notes, source_system]], '|')) AS row_hash
FROM raw_orders
