-- Rows upserted per entity in the last hour.
SELECT entity_name, sum(rows_upserted)::BIGINT AS upserted_last_hour
FROM sync_history WHERE status = 'SUCCESS' AND started_at >= TIMESTAMP '2026-06-30 11:00:00' GROUP BY ALL
