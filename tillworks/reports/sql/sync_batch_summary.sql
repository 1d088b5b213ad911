-- The totals and decisions of each past poll.
SELECT source_system, time_bucket(INTERVAL 15 MINUTE, started_at) AS poll_start, count(*) AS attempts,
    count(*) FILTER (status != 'SUCCESS') AS failed,
    sum(if(status = 'SUCCESS', ifnull(rows_fetched, 0), 0))::BIGINT AS total_fetched,
    sum(if(status = 'SUCCESS', ifnull(rows_upserted, 0), 0))::BIGINT AS total_upserted,
    failed > attempts / 2 AS gate_failed, NOT gate_failed AND total_upserted != 0 AS rebuild_marts
FROM sync_history
GROUP BY source_system, poll_start
