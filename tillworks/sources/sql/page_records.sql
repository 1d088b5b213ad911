-- uses: readable_pages
-- Each record as JSON, beside the Unicode white space characters and the pattern of a time.
SELECT *, nullif(trim(record ->> 'code', spaces), '') AS code,
    try_cast(regexp_extract(trim(record ->> 'modifiedDate', spaces), feed_time) AS TIMESTAMP) AS modified_at
FROM (
    SELECT page_id, source_system, entity_name, fetched_at,
        generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record,
        array_to_string([chr(point::INT) FOR point IN
            range(9, 14) || [32, 133, 160, 5760] || range(8192, 8203) || [8232, 8233, 8239, 8287, 12288]], '')
            AS spaces,
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?$' AS feed_time
    FROM readable_pages
)
