-- uses: order_sheets
-- Each workbook's found and missing columns.
SELECT file_name, sheet.sheet_name,
    coalesce(array_to_string(list_sort(map_keys(place)), ','), '') AS found_columns,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing) = 0 AS accepted
FROM order_sheets
