-- uses: order_file_headers, sheet_rows
-- Each workbook's headers and its numbers of rows.
SELECT found.*, coalesce(array_to_string([coalesce(it, '') FOR it IN order_sheets.sheet.header], ','), '') AS headers,
    count(row_no) AS data_rows, count(reason) AS rejected_rows
FROM order_file_headers found JOIN order_sheets USING (file_name) LEFT JOIN sheet_rows USING (file_name)
GROUP BY ALL
