-- uses: dq_not_null, dq_unique, dq_accepted_values, dq_relationships, dq_ranges, dq_freshness
-- The outcome of every check of the suite.
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'not_null' AS kind, model, subject, failures FROM dq_not_null
    UNION ALL
    SELECT 'unique', model, subject, failures FROM dq_unique WHERE model NOT IN ('order_batches', 'feed_pages')
    UNION ALL
    SELECT 'accepted_values', model, subject, failures FROM dq_accepted_values
    UNION ALL
    SELECT 'relationships', model, subject, failures FROM dq_relationships WHERE model = 'raw_forecast_results'
    UNION ALL
    SELECT 'range', model, subject, failures FROM dq_ranges
    UNION ALL
    SELECT 'freshness', 'raw_forecast_runs', 'run_finished_at', if(passed, 0, 1) FROM dq_freshness
)
