-- uses: synced_records, table_versions
-- The counts of one poll, per entity.
WITH applied AS (
    SELECT *, entity_name = 'inventory'
        OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, key ORDER BY turn) AS upserted
    FROM table_versions WHERE due
)
SELECT entity AS entity_name,
    (SELECT coalesce(sum(if(entity = 'inventory', json_array_length(record, '$.inventories'), due::INT)), 0)
        FROM synced_records WHERE entity_name = entity)::BIGINT AS rows_fetched,
    (SELECT count(*) FROM applied WHERE entity_name = entity AND upserted) AS rows_upserted,
    (SELECT count(*) FROM applied WHERE entity_name = entity AND NOT upserted) AS rows_skipped,
    (SELECT count(DISTINCT key) FROM applied WHERE table_name = target) AS table_rows,
    EXISTS (FROM applied WHERE turn > 0 AND upserted) AS marts_rebuilt
FROM (VALUES ('invoices', 'raw_orders'), ('orders', 'raw_orders'), ('products', 'raw_products'),
    ('customers', 'raw_customers'), ('inventory', 'raw_inventory')) feeds(entity, target)
