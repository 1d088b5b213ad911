-- The headers that name each line column.
SELECT name, unnest(headers) AS spelling
FROM (VALUES
    ('order_id', ['order_id', 'mã đơn']),
    ('order_date', ['order_date', 'ngày bán', 'ngày', 'date']),
    ('customer_id', ['customer_id', 'mã khách']),
    ('customer_phone', ['customer_phone', 'sdt', 'số điện thoại', 'phone']),
    ('product_code', ['product_code', 'mã sp', 'mã hàng']),
    ('product_name', ['product_name', 'tên sp', 'tên hàng']),
    ('qty_sold', ['qty_sold', 'số lượng', 'sl', 'qty', 'quantity']),
    ('selling_price', ['selling_price', 'đơn giá', 'giá bán', 'price']),
    ('cost_price', ['cost_price', 'giá vốn', 'cost']),
    ('discount_amount', ['discount_amount', 'chiết khấu', 'ck', 'discount']),
    ('payment_method', ['payment_method', 'thanh toán', 'payment']),
    ('order_type', ['order_type', 'loại đơn', 'loại']),
    ('staff_id', ['staff_id', 'nhân viên', 'nv']),
    ('notes', ['notes', 'ghi chú'])
) known(name, headers)
