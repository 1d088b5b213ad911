-- uses: page_records, sync_window
-- Each record with its turn in a poll, and whether a normal run, a full refresh and one of two polls take it.
SELECT page_id, record_no, entity_name, record, modified_at,
    row_number() OVER (ORDER BY entity_name = 'orders', fetched_at, page_id, record_no) AS turn,
    coalesce(modified_at >= window_from, true) AS due,
    coalesce(modified_at >= full_refresh_from, true) AS due_in_full_refresh,
    if(fetched_at < TIMESTAMP '2026-06-30 18:00:00', 1, 2) AS poll_no,
    coalesce(modified_at >= if(fetched_at > window_to, window_to, window_from), true) AS due_in_its_poll
FROM page_records JOIN sync_window USING (source_system, entity_name)
