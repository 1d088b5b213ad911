-- uses: stock_entries
-- Each product's stock per day over all branches of that day's last delivery.
SELECT snapshot_date, product_code, count(*) AS branch_entries, sum(qty_on_hand) AS qty_on_hand,
    sum(qty_reserved) AS qty_reserved, sum(qty_on_hand) - sum(qty_reserved) AS qty_available,
    count(*) FILTER (qty_on_hand <= 0) AS entries_without_stock
FROM (
    FROM stock_entries
    QUALIFY rank() OVER (
        PARTITION BY snapshot_date, product_code ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
)
GROUP BY snapshot_date, product_code
