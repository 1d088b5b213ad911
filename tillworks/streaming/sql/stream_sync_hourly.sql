-- Sync attempts per hour and entity.
SELECT date_trunc('hour', started_at) AS hour_start, entity_name, count(*) AS attempts,
    count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
    ifnull(sum(rows_upserted) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_upserted,
    max(duration_ms) AS max_duration_ms
FROM sync_history
GROUP BY ALL
