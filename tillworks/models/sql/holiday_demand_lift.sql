-- uses: demand_history, holiday_windows
-- Each product's demand around each holiday against its ordinary days.
WITH means AS (
    SELECT product_code, holiday, count(*) AS days, avg(qty_sold) AS qty
    FROM demand_history history LEFT JOIN holiday_windows ON history.ds BETWEEN window_start AND window_end
    WHERE history.ds >= DATE '2026-06-30' - 730
    GROUP BY ALL
)
SELECT product_code, festive.holiday, festive.days AS holiday_days, festive.qty AS holiday_avg_qty,
    ordinary.qty AS ordinary_avg_qty, festive.qty / nullif(ordinary.qty, 0) AS lift
FROM (FROM means WHERE holiday IS NOT NULL) festive
LEFT JOIN (FROM means WHERE holiday IS NULL) ordinary USING (product_code)
