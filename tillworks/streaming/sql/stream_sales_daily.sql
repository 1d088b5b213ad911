-- uses: upsert_merge
-- The daily sales mart over the order table as the batches leave it.
WITH raw_orders AS (FROM upsert_merge)
FROM ({{ sales_daily }})
