-- uses: order_sheets
-- Every data row of an order sheet, typed, with the reason to reject it if there is one.
SELECT *, CASE WHEN len(missing) > 0 THEN 'file_refused'
    WHEN order_id IS NULL THEN 'missing_order_id'
    WHEN order_date IS NULL THEN 'bad_date'
    WHEN (qty_sold > 0) IS NOT TRUE THEN 'bad_quantity'
    WHEN (selling_price > 0) IS NOT TRUE THEN 'bad_price' END AS reason
FROM (
    SELECT received_at, place, missing, file_name, row_no,
        nullif(cells[place['order_id']], '') AS order_id,
        try_strptime(regexp_extract(cells[place['order_date']], day_and_time, 1),
            ['%d/%m/%Y', '%Y-%m-%d', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']) AS order_date,
        nullif(cells[place['customer_id']], '') AS customer_id,
        nullif(cells[place['customer_phone']], '') AS customer_phone,
        nullif(cells[place['product_code']], '') AS product_code,
        nullif(cells[place['product_name']], '') AS product_name,
        try_cast(regexp_extract(cells[place['qty_sold']], number, 1) AS DECIMAL(10,2)) AS qty_sold,
        try_cast(regexp_extract(cells[place['selling_price']], number, 1) AS DECIMAL(15,2)) AS selling_price,
        coalesce(try_cast(regexp_extract(cells[place['cost_price']], number, 1) AS DECIMAL(15,2)), 0) AS cost_price,
        coalesce(try_cast(regexp_extract(cells[place['discount_amount']], number, 1) AS DECIMAL(15,2)), 0)
            AS discount_amount,
        nullif(cells[place['payment_method']], '') AS payment_method,
        if(place['order_type'] IS NULL, 'retail', nullif(cells[place['order_type']], '')) AS order_type,
        nullif(cells[place['staff_id']], '') AS staff_id,
        nullif(cells[place['notes']], '') AS notes,
        'excel' AS source_system
    FROM (
        SELECT * EXCLUDE (sheet), generate_subscripts(sheet.cells, 1)::INT AS row_no, unnest(sheet.cells) AS cells,
            '^ *([+-]?(\d+\.?\d*|\.\d+)) *$' AS number,
            '^ *((\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)( \d\d:\d\d:\d\d)?) *$' AS day_and_time
        FROM order_sheets
    )
)
