-- uses: warehouse_build, forecast_eligibility
-- The totals of a build after the weekly job. The forecast mart adds its stock, and stays if that job is refused.
WITH gate AS (
    SELECT coalesce(avg((outcome = 'trained')::INT) >= 0.5, false) AS passed
    FROM forecast_eligibility WHERE training_days > 0
), stock AS (
    SELECT qty_on_hand AS qty FROM forecast_eligibility LEFT JOIN latest_stock USING (product_code)
    WHERE outcome = 'trained' AND (FROM gate)
    UNION ALL SELECT current_stock_qty FROM demand_forecast WHERE NOT (FROM gate)
)
FROM warehouse_build WHERE model != 'demand_forecast'
UNION ALL SELECT 'demand_forecast', count(*), coalesce(sum(qty), 0)::DECIMAL(38,4) FROM stock
