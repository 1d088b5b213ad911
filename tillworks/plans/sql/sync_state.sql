-- The mark and last outcome of each shop account and entity.
SELECT source_system, entity_name,
    if(bool_or(succeeded), last(sync_window_to ORDER BY turn) FILTER (succeeded),
        first(sync_window_from ORDER BY turn)) AS last_synced_at,
    last(finished_at ORDER BY turn) AS last_run_at,
    last(status ORDER BY turn) AS last_run_status,
    coalesce(last(rows_fetched ORDER BY turn) FILTER (succeeded), 0) AS rows_fetched,
    coalesce(last(rows_upserted ORDER BY turn) FILTER (succeeded), 0) AS rows_upserted,
    last(if(succeeded, NULL, error_message) ORDER BY turn) AS error_message
FROM (
    SELECT *, status = 'SUCCESS' AS succeeded, row_number() OVER (ORDER BY started_at, sync_id) AS turn
    FROM sync_history WHERE status IN ('SUCCESS', 'FAILED')
)
GROUP BY source_system, entity_name
