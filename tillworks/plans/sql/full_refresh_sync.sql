-- uses: table_versions
-- How a full refresh changes each table.
SELECT table_name, count(*) FILTER (was_stored) AS rows_before, count(key) AS rows_after,
    count(*) FILTER (NOT was_stored) AS rows_added, count(*) FILTER (was_stored AND differs) AS rows_changed
FROM (SELECT unnest(['raw_orders', 'raw_products', 'raw_customers', 'raw_inventory']) AS table_name)
LEFT JOIN (
    SELECT table_name, key, min(turn) = 0 AS was_stored, arg_min(content, turn) != arg_max(content, turn) AS differs
    FROM table_versions WHERE due_in_full_refresh
    GROUP BY ALL
) USING (table_name)
GROUP BY table_name
