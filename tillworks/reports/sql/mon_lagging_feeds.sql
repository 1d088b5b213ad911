-- uses: sync_window
-- The accounts and entities whose mark is missing or over half an hour old.
SELECT source_system, entity_name, last_synced_at,
    date_sub('minute', last_synced_at, TIMESTAMP '2026-06-30 12:00:00') AS minutes_behind,
    last_run_status, error_message
FROM sync_window FULL JOIN sync_state USING (source_system, entity_name)
WHERE (last_synced_at >= TIMESTAMP '2026-06-30 11:30:00') IS NOT TRUE
