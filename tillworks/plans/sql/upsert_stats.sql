-- uses: stored_lines, batch_rows
-- What each batch does when its rows are applied one by one.
SELECT batch_id, count(*) AS batch_rows,
    count(*) FILTER (previous IS NULL) AS inserted,
    count(*) FILTER (previous IS NOT NULL AND previous IS DISTINCT FROM content) AS updated,
    count(*) FILTER (previous IS NOT DISTINCT FROM content) AS skipped
FROM (
    SELECT *, lag(content) OVER (PARTITION BY order_id ORDER BY turn) AS previous
    FROM (FROM stored_lines UNION ALL BY NAME FROM batch_rows)
)
WHERE turn > 0
GROUP BY batch_id
