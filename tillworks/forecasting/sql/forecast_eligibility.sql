-- uses: product_days, demand_history
-- Whether each sold product can be forecast.
SELECT *, CASE WHEN days_with_sales < 30 THEN 'too_few_sales' WHEN training_days < 60 THEN 'short_history'
    ELSE 'trained' END AS outcome
FROM (
    SELECT product_code, count(*) AS days_with_sales, min(ds) AS first_sale_date, max(ds) AS last_sale_date,
        (SELECT count(*) FROM demand_history history
            WHERE history.product_code = sold.product_code AND history.ds >= DATE '2026-06-30' - 730) AS training_days
    FROM product_days sold
    GROUP BY product_code
)
