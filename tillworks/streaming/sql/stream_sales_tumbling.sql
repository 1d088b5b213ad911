-- uses: dedupe_latest
-- The sales in the order batches per quarter of an hour and channel.
SELECT time_bucket(INTERVAL 15 MINUTE, order_date) AS window_start, ifnull(order_type, 'retail') AS order_type,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS total_orders, sum(qty_sold) AS total_qty,
    sum(qty_sold::DECIMAL(19,2) * selling_price - ifnull(discount_amount, 0)) AS total_revenue
FROM dedupe_latest
WHERE order_date IS NOT NULL AND qty_sold > 0 AND selling_price > 0
GROUP BY 1, 2
