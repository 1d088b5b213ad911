-- uses: sync_state
-- The changes that the next poll asks for.
SELECT source_system, entity_name, last_synced_at IS NOT NULL AS has_state,
    coalesce(last_synced_at, window_to - to_days(if(entity_name = 'inventory', 1, 30))) AS window_from,
    if(has_state, window_to - INTERVAL 365 DAY, window_from) AS full_refresh_from, window_to
FROM (
    SELECT source_system, TIMESTAMP '2026-06-30 23:00:00' AS window_to,
        unnest(['invoices', 'orders', 'products', 'customers', 'inventory']) AS entity_name
    FROM (SELECT source_system FROM sync_history UNION SELECT source_system FROM feed_pages)
)
LEFT JOIN sync_state USING (source_system, entity_name)
