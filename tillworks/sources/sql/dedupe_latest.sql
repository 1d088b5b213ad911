-- uses: batch_rows
-- The last version of each delivered line.
SELECT unnest(content), batch_id, row_no, deliveries, versions
FROM batch_rows
JOIN (
    SELECT max(turn) AS turn, count(*) AS deliveries, count(DISTINCT content) AS versions
    FROM batch_rows GROUP BY order_id
) USING (turn)
