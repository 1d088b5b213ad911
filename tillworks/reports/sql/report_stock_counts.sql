-- uses: inventory_health
-- The headline stock figures.
SELECT count(*) FILTER (stock_status = 'HẾT HÀNG') AS out_of_stock,
    count(*) FILTER (stock_status IN ('SẮP HẾT', 'CẦN NHẬP')) AS low_stock,
    count(*) FILTER (need_reorder) AS to_reorder,
    count(*) FILTER (stock_status IN ('CHẬM BÁN', 'HÀNG CHẾT')) AS slow_or_dead,
    ifnull(sum(qty_on_hand) FILTER (stock_status IN ('CHẬM BÁN', 'HÀNG CHẾT')), 0) AS slow_or_dead_qty
FROM inventory_health
