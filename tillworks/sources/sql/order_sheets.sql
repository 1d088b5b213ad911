-- uses: header_spellings
-- Each workbook's order sheet, with the place of each column that its headers name.
WITH chosen AS (
    SELECT file_name, received_at, coalesce(
        [it FOR it IN sheets IF regexp_matches(lower(it.sheet_name), 'order|sale|đơn|bán')][1], sheets[1]) AS sheet
    FROM order_files
), places AS (
    SELECT file_name, name, min(place) AS place
    FROM (SELECT file_name, generate_subscripts(sheet.header, 1) AS place, unnest(sheet.header) AS text FROM chosen)
    JOIN header_spellings ON spelling = lower(regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    GROUP BY ALL
)
SELECT *, [name FOR name IN ['order_date', 'order_id', 'product_code', 'qty_sold', 'selling_price']
    IF place[name] IS NULL] AS missing
FROM chosen
LEFT JOIN (SELECT file_name, map_from_entries(list((name, place))) AS place FROM places GROUP BY ALL)
    USING (file_name)
