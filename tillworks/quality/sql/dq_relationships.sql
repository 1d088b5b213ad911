-- The rows that refer to something that is not stored.
SELECT *
FROM (
    SELECT 'raw_forecast_results', 'run_id', 'raw_forecast_runs', count(run_id), count(lost), count(DISTINCT lost)
    FROM (
        SELECT run_id, if(run_id IN (SELECT run_id FROM raw_forecast_runs), NULL, run_id) AS lost
        FROM raw_forecast_results
    )
    UNION ALL
    SELECT 'raw_orders', 'product_code', 'raw_products', count(product_code), count(lost), count(DISTINCT lost)
    FROM (
        SELECT product_code, if(product_code IN (SELECT product_code FROM raw_products), NULL, product_code) AS lost
        FROM raw_orders
    )
    UNION ALL
    SELECT 'raw_orders', 'customer_id', 'raw_customers', count(customer_id), count(lost), count(DISTINCT lost)
    FROM (
        SELECT customer_id, if(customer_id IN (SELECT customer_id FROM raw_customers), NULL, customer_id) AS lost
        FROM raw_orders
    )
    UNION ALL
    SELECT 'raw_inventory', 'product_code', 'raw_products', count(product_code), count(lost), count(DISTINCT lost)
    FROM (
        SELECT product_code, if(product_code IN (SELECT product_code FROM raw_products), NULL, product_code) AS lost
        FROM raw_inventory
    )
) found(model, subject, parent, checked_rows, failures, missing_keys)
