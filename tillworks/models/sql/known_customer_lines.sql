-- uses: stg_orders
-- The last year's lines of known customers.
SELECT * FROM stg_orders WHERE order_date_day >= DATE '2026-06-30' - 365 AND customer_id != 'UNKNOWN'
