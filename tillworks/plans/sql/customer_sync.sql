-- uses: customer_versions
-- The customer table after the due customers, with what happened to each row.
SELECT unnest(final), action
FROM (
    SELECT arg_max(content, turn) AS final,
        CASE WHEN min(turn) > 0 THEN 'inserted' WHEN max(turn) = 0 THEN 'untouched'
            WHEN arg_min(content, turn) IS DISTINCT FROM arg_max(content, turn) THEN 'updated'
            ELSE 'skipped' END AS action
    FROM customer_versions
    WHERE turn = 0 OR (due AND entity_name = 'customers')
    GROUP BY key
)
