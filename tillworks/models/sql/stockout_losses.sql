-- uses: product_days
-- The likely cost of the days on which each product was out of stock.
SELECT product_code, days_in_stock, days_out_of_stock,
    {{ qty_short / days_in_stock, 2 }} AS lost_qty,
    {{ money_short / days_in_stock, 0 }} AS lost_revenue
FROM (
    SELECT product_code, days_in_stock, days_out_of_stock,
        greatest(sum(qty * weight), 0) AS qty_short, greatest(sum(money * weight), 0) AS money_short
    FROM (
        SELECT product_code, snapshot_date AS ds,
            count(*) FILTER (qty_on_hand > 0) OVER (PARTITION BY product_code) AS days_in_stock,
            count(*) FILTER (qty_on_hand <= 0) OVER (PARTITION BY product_code) AS days_out_of_stock,
            if(qty_on_hand > 0, days_out_of_stock, -days_in_stock) AS weight
        FROM raw_inventory WHERE qty_on_hand IS NOT NULL
    )
    LEFT JOIN product_days USING (product_code, ds)
    GROUP BY ALL
)
WHERE days_out_of_stock > 0
