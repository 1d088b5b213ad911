-- uses: stored_lines, batch_rows
-- The order table after the batches, with what happened to each line.
SELECT unnest(final), ingested_at, action
FROM (
    SELECT arg_max(content, turn) AS final, first(ingested_at ORDER BY turn) AS ingested_at,
        CASE WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) = 0 THEN 'untouched'
            WHEN arg_min(content, turn) IS DISTINCT FROM arg_max(content, turn) THEN 'updated'
            ELSE 'skipped' END AS action
    FROM (FROM stored_lines UNION ALL SELECT order_id, received_at, turn, content FROM batch_rows)
    GROUP BY order_id
)
