-- uses: known_customer_lines
-- Each customer's most frequent product, channel and payment method.
SELECT customer_id,
    first(product_code ORDER BY product_lines DESC, product_code) AS favorite_product,
    first(order_type ORDER BY channel_lines DESC, order_type) AS primary_order_type,
    first(payment_method ORDER BY payment_lines DESC, payment_method) AS primary_payment,
    if(primary_order_type IN ('wholesale', 'contractor'), 'B2B', 'B2C') AS customer_segment_b2b_b2c
FROM (
    SELECT *, count(product_code) OVER (PARTITION BY customer_id, product_code) AS product_lines,
        count(*) OVER (PARTITION BY customer_id, order_type) AS channel_lines,
        count(*) OVER (PARTITION BY customer_id, payment_method) AS payment_lines
    FROM known_customer_lines
)
GROUP BY customer_id
