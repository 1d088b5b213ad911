-- uses: stock_entries
-- The last known stock of every product in every branch.
SELECT product_code, branch_id, fetched_at AS seen_at, qty_on_hand, qty_reserved,
    qty_on_hand::DECIMAL(38,2) - qty_reserved AS qty_available, warehouse_loc
FROM stock_entries
WHERE branch_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_code, branch_id ORDER BY fetched_at DESC, page_id DESC, record_no DESC, entry_no DESC) = 1
