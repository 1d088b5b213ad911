-- uses: rfm
-- The 20 VIPs who spent most.
SELECT customer_id, (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS position,
    segment, order_count, total_revenue, recency_days, last_order_date
FROM rfm
WHERE is_vip
QUALIFY position <= 20
