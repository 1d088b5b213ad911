-- uses: stock_entries
-- Every stored and delivered version of a stock row.
SELECT snapshot_date || product_code AS key, turn, true AS due, true AS due_in_full_refresh,
    CASE WHEN fetched_at < TIMESTAMP '2026-06-30 18:00:00' THEN 1 WHEN turn > 0 THEN 2 END AS poll_no,
    struct_pack(snapshot_date, product_code, qty_on_hand, qty_reserved, warehouse_loc) AS content
FROM (
    SELECT *, 0 AS turn FROM raw_inventory
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY fetched_at, page_id, record_no, entry_no) AS turn FROM stock_entries
)
