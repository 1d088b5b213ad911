-- uses: product_days
-- The gap-free daily demand of every product with 30 selling days.
SELECT product_code, ds, ifnull(qty, 0) AS qty_sold, ifnull(money, 0) AS revenue, ifnull(lines, 0) AS order_count,
    year(ds)::INT AS year, month(ds)::INT AS month, day(ds)::INT AS day_of_month,
    dayofweek(ds)::INT AS day_of_week, week(ds)::INT AS iso_week, (isodow(ds) > 5)::INT AS is_weekend,
    (ds - launch)::INT AS days_since_launch
FROM (
    SELECT product_code, launch, launch + unnest(range(DATE '2026-06-30' - launch + 1))::INT AS ds
    FROM (SELECT product_code, min(ds) AS launch FROM product_days GROUP BY ALL HAVING count(*) >= 30)
)
LEFT JOIN product_days USING (product_code, ds)
