-- uses: synced_records, table_versions
-- The counts of two polls per entity, when the pages fetched from 18:00 on reach only the second.
WITH applied AS (
    SELECT *, entity_name = 'inventory'
        OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name, key ORDER BY poll_no NULLS FIRST, turn)
        AS upserted
    FROM table_versions WHERE due_in_its_poll IS NOT FALSE
)
SELECT poll AS poll_no, entity AS entity_name,
    (SELECT coalesce(sum(if(entity = 'inventory', json_array_length(record, '$.inventories'), due_in_its_poll::INT)), 0)
        FROM synced_records WHERE entity_name = entity AND poll_no = poll)::BIGINT AS rows_fetched,
    (SELECT count(*) FROM synced_records
        WHERE entity_name = entity AND poll_no = poll AND modified_at IS NULL AND entity != 'inventory')
        AS undated_records,
    (SELECT count(*) FROM applied WHERE entity_name = entity AND poll_no = poll AND upserted) AS rows_upserted,
    (SELECT count(*) FROM applied WHERE entity_name = entity AND poll_no = poll AND NOT upserted) AS rows_skipped,
    (SELECT count(DISTINCT key) FROM applied WHERE table_name = target AND coalesce(poll_no, 0) <= poll) AS table_rows,
    EXISTS (FROM applied WHERE poll_no = poll AND upserted) AS marts_rebuilt
FROM (VALUES (1), (2)) polls(poll), (VALUES ('invoices', 'raw_orders'), ('orders', 'raw_orders'),
    ('products', 'raw_products'), ('customers', 'raw_customers'), ('inventory', 'raw_inventory')) feeds(entity, target)
