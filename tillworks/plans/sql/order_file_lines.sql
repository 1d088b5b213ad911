-- uses: sheet_rows
-- The valid order lines of the workbooks.
SELECT * EXCLUDE (received_at, place, missing, reason) FROM sheet_rows WHERE reason IS NULL
