-- The ten most recent sync attempts.
SELECT sync_id, (row_number() OVER (ORDER BY started_at DESC, sync_id DESC))::INT AS position,
    source_system, entity_name, started_at, status, rows_fetched, rows_upserted, duration_ms, error_message
FROM sync_history
QUALIFY position <= 10
