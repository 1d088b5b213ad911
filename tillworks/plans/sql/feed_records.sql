-- uses: page_records
-- One row per landed record.
SELECT page_id, record_no, source_system, entity_name, fetched_at,
    (record ->> 'id')::BIGINT AS record_id, code, modified_at
FROM page_records
