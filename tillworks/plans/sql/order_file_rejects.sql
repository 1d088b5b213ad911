-- uses: sheet_rows
-- The workbook rows that cannot be loaded.
SELECT file_name, row_no, order_id, reason FROM sheet_rows WHERE reason IS NOT NULL
