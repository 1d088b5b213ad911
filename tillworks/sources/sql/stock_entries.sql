-- uses: page_records
-- Every branch entry of every delivery of a product, with the time of its poll.
SELECT fetched_at, page_id, record_no, entry_no, fetched_at::DATE AS snapshot_date, code AS product_code,
    (entry ->> 'branchId')::BIGINT AS branch_id,
    coalesce(entry ->> 'onHand', '0')::DECIMAL(10,2) AS qty_on_hand,
    coalesce(entry ->> 'reserved', '0')::DECIMAL(10,2) AS qty_reserved,
    coalesce(nullif(trim(entry ->> 'branchName', spaces), ''), 'main') AS warehouse_loc
FROM (
    SELECT *, generate_subscripts(json_extract(record, '$.inventories[*]'), 1)::INT AS entry_no,
        unnest(json_extract(record, '$.inventories[*]')) AS entry
    FROM page_records
    WHERE entity_name = 'inventory' AND code IS NOT NULL
)
