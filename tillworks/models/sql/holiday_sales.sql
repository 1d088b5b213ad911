-- uses: holiday_windows, stg_orders
-- The sales in each holiday's window.
SELECT holiday, ds, window_start, window_end, count(order_id) AS total_orders,
    ifnull(sum(qty_sold), 0) AS total_qty, ifnull(sum(revenue), 0) AS total_revenue
FROM holiday_windows LEFT JOIN stg_orders ON order_date_day BETWEEN window_start AND window_end
GROUP BY ALL
