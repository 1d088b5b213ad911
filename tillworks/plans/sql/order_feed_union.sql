-- uses: document_lines
-- One order table from all invoices and then all slips.
SELECT * EXCLUDE (page_id, record_no, entity_name, fetched_at)
FROM document_lines
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY entity_name = 'orders' DESC, fetched_at DESC, page_id DESC, record_no DESC) = 1
