-- uses: document_lines
-- The order lines of every delivery of an order slip.
SELECT * EXCLUDE (entity_name, fetched_at) FROM document_lines WHERE entity_name = 'orders'
