-- uses: order_file_headers
-- Every header of each workbook, and what became of it.
SELECT file_name, position, sheet_name, header, name AS matched_column,
    CASE WHEN place[name] = position THEN 'used' WHEN name IS NOT NULL THEN 'repeated'
        WHEN trimmed != '' THEN 'unknown' ELSE 'blank' END AS status,
    accepted, missing_columns
FROM (
    SELECT *, regexp_replace(header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS trimmed
    FROM (
        SELECT file_name, place, generate_subscripts(sheet.header, 1)::INT AS position, unnest(sheet.header) AS header
        FROM order_sheets
    )
)
JOIN order_file_headers USING (file_name)
LEFT JOIN header_spellings ON spelling = lower(trimmed)
