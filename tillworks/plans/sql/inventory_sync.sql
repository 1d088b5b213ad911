-- uses: stock_versions
-- The stock snapshots after all stock pages, with what happened to each row.
SELECT unnest(final), action
FROM (
    SELECT arg_max(content, turn) AS final,
        CASE WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) = 0 THEN 'untouched' ELSE 'updated' END AS action
    FROM stock_versions
    GROUP BY key
)
