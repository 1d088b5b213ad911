-- uses: order_file_load
-- The daily sales mart over the order table as the workbooks leave it.
WITH raw_orders AS (SELECT *, NULL AS ingested_at FROM order_file_load)
FROM ({{ sales_daily }})
