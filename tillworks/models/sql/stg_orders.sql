-- The valid order lines.
SELECT *,
    if(revenue > 0, {{ 100 * gross_profit / revenue, 2 }}, 0) AS gross_margin_pct,
    md5(order_id || '|' || product_code) AS order_line_key
FROM (
    SELECT order_id, product_code, ifnull(customer_id, 'UNKNOWN') AS customer_id,
        order_date, order_date::DATE AS order_date_day, year(order_date)::INT AS order_year,
        month(order_date)::INT AS order_month, dayofweek(order_date)::INT AS order_dow,
        product_name, qty_sold, selling_price, cost_price, ifnull(discount_amount, 0) AS discount_amount,
        (qty_sold::DECIMAL(19,2) * selling_price - ifnull(discount_amount, 0))::DECIMAL(38,4) AS revenue,
        revenue - qty_sold::DECIMAL(19,2) * ifnull(cost_price, 0) AS gross_profit,
        ifnull(payment_method, 'unknown') AS payment_method, ifnull(order_type, 'retail') AS order_type,
        ifnull(source_system, 'unknown') AS source_system, staff_id, notes, ingested_at
    FROM raw_orders
    WHERE order_date IS NOT NULL AND qty_sold > 0 AND selling_price > 0
)
