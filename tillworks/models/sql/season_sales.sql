-- uses: stg_orders
-- Daily sales with their season.
SELECT order_date_day AS date,
    CASE WHEN order_month <= 2 THEN 'TẾT' WHEN order_month IN (5, 6, 7) THEN 'HÈ'
        WHEN order_month = 9 THEN 'TRUNG THU' WHEN order_month >= 11 THEN 'CUỐI NĂM (Sale)'
        ELSE 'BÌNH THƯỜNG' END AS season,
    order_month IN (1, 2, 5, 6, 7, 11, 12) AS is_high_season,
    list_bool_or([order_date_day - first_day BETWEEN 0 AND 8 FOR first_day IN
        ['2022-01-29', '2023-01-20', '2024-02-08', '2025-01-25', '2026-02-15', '2027-02-04',
        '2028-01-24']::DATE[]]) AS in_lunar_new_year,
    count(*) AS total_orders, sum(qty_sold) AS total_qty, sum(revenue) AS total_revenue
FROM stg_orders
GROUP BY order_date_day, order_month
