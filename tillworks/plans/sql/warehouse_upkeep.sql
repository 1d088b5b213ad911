-- uses: upsert_merge
-- Per sale day, its lines before and after the batches, and how the one became the other.
WITH fates AS (
    SELECT merged.order_date::DATE AS new_day, stored.order_date::DATE AS old_day, action, merged.qty_sold,
        action = 'updated' AND new_day IS DISTINCT FROM old_day AS moved
    FROM upsert_merge merged LEFT JOIN raw_orders stored USING (order_id)
)
SELECT sale_day, count(*) FILTER (was) AS rows_before, count(*) FILTER (action = 'inserted') AS rows_added,
    count(*) FILTER (was AND action = 'updated' AND NOT moved) AS rows_changed,
    count(*) FILTER (moved AND NOT was) AS rows_moved_in, count(*) FILTER (moved AND was) AS rows_moved_out,
    count(*) FILTER (NOT was) AS rows_after, coalesce(sum(qty_sold) FILTER (NOT was), 0)::DECIMAL(38,2) AS total_qty
FROM (
    SELECT old_day AS sale_day, true AS was, * FROM fates WHERE action != 'inserted'
    UNION ALL SELECT new_day, false, * FROM fates
)
GROUP BY sale_day
