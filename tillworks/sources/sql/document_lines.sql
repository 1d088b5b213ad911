-- uses: page_records
-- The order lines of every delivery of an invoice or order slip.
SELECT page_id, record_no, entity_name, fetched_at,
    printf('%s_%03d', code, line_no) AS order_id,
    try_cast(regexp_extract(trim(sold_at, spaces), feed_time) AS TIMESTAMP) AS order_date,
    coalesce(nullif(trim(record ->> 'customerCode', spaces), ''), record ->> 'customerId') AS customer_id,
    nullif(trim(record ->> 'customerPhone', spaces), '') AS customer_phone,
    nullif(trim(item ->> 'productCode', spaces), '') AS product_code,
    nullif(trim(item ->> 'productName', spaces), '') AS product_name,
    (item ->> 'quantity')::DECIMAL(10,2) AS qty_sold,
    coalesce(item ->> 'price', '0')::DECIMAL(15,2) AS selling_price,
    coalesce(item ->> 'costPrice', '0')::DECIMAL(15,2) AS cost_price,
    coalesce(item ->> 'discount', '0')::DECIMAL(15,2) AS discount_amount,
    if(method IN ('Cash', 'Card', 'Transfer', 'Voucher', 'Debt'), lower(method), 'unknown') AS payment_method,
    CASE WHEN (record ->> 'customerType') = '1' THEN 'wholesale'
        WHEN (record ->> 'total')::DECIMAL(38,2) >= 50000000 THEN 'contractor'
        ELSE 'retail' END AS order_type,
    record ->> 'soldById' AS staff_id,
    coalesce(nullif(trim(item ->> 'note', spaces), ''),
        nullif(trim(record ->> 'description', spaces), '')) AS notes,
    if(entity_name = 'invoices', 'pos', 'pos_order') AS source_system
FROM (
    SELECT *, generate_subscripts(items, 1) AS line_no, unnest(items) AS item
    FROM (
        SELECT * EXCLUDE (source_system),
            if(entity_name = 'invoices', json_extract(record, '$.invoiceDetails[*]'),
                json_extract(record, '$.orderDetails[*]')) AS items,
            if(entity_name = 'orders' AND coalesce(record ->> 'purchaseDate', '') = '',
                record ->> 'createdDate', record ->> 'purchaseDate') AS sold_at,
            nullif(trim(record ->> '$.payments[0].method', spaces), '') AS method
        FROM page_records
        WHERE entity_name IN ('invoices', 'orders') AND code IS NOT NULL
            AND (record ->> 'status') IS DISTINCT FROM '2'
    )
)
WHERE product_code IS NOT NULL AND qty_sold > 0
