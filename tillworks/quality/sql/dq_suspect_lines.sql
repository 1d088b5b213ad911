-- uses: stg_orders
-- The lines with negative revenue or an unrealistic margin.
SELECT order_id, product_code, revenue, gross_margin_pct,
    if(revenue < 0, 'negative_revenue', if(gross_margin_pct > 0, 'margin_too_high', 'margin_too_low')) AS reason
FROM stg_orders
WHERE revenue < 0 OR gross_margin_pct NOT BETWEEN -10 AND 80
