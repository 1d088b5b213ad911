-- uses: upsert_merge
-- The order table after all order batches.
SELECT * EXCLUDE (ingested_at, action) FROM upsert_merge
