-- uses: readable_pages
-- Whether each poll's pages add up to the announced total.
SELECT *, coalesce(records = announced_total, false) AS complete
FROM (
    SELECT source_system, entity_name, fetched_at, count(*) AS pages,
        count(*) FILTER (records IS NULL) AS unreadable_pages,
        coalesce(sum(len(records)) FILTER (used), 0)::BIGINT AS records,
        max((page ->> 'total')::BIGINT) FILTER (used) AS announced_total
    FROM (
        SELECT *, page_id = max(page_id) FILTER (records IS NOT NULL)
            OVER (PARTITION BY source_system, entity_name, fetched_at, page_offset) AS used
        FROM readable_pages
    )
    GROUP BY ALL
)
