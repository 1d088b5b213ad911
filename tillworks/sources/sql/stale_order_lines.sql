-- uses: page_records, document_lines, stg_orders
-- Stored lines that the last delivery of their document does not give.
SELECT stored.order_id, document.code AS document_code,
    if((document.record ->> 'status') = '2', 'cancelled', 'line_gone') AS reason, staged.revenue
FROM raw_orders stored
JOIN (
    SELECT * FROM page_records
    WHERE entity_name IN ('invoices', 'orders')
    QUALIFY row_number() OVER (
        PARTITION BY entity_name, code ORDER BY fetched_at DESC, page_id DESC, record_no DESC) = 1
) document
    ON document.code = regexp_extract(stored.order_id, '(?s)^(.*)_[^_]*$', 1)
    AND stored.source_system = if(document.entity_name = 'invoices', 'pos', 'pos_order')
LEFT JOIN stg_orders staged USING (order_id)
WHERE NOT EXISTS (
    SELECT 1 FROM document_lines line
    WHERE line.page_id = document.page_id AND line.record_no = document.record_no
        AND line.order_id = stored.order_id
)
