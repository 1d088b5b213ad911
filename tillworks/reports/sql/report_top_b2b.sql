-- uses: known_customer_lines
-- The 20 business customers who spent most in the last 90 days.
SELECT customer_id, (row_number() OVER (ORDER BY total_revenue DESC, customer_id))::INT AS position,
    * EXCLUDE (customer_id)
FROM (
    SELECT customer_id, count(*) AS order_count, sum(qty_sold) AS total_qty, round(sum(revenue)) AS total_revenue,
        {{ sum(revenue) / count(*), 0 }} AS avg_order_value,
        max(order_date_day) AS last_order_date
    FROM known_customer_lines
    WHERE order_date_day >= DATE '2026-04-01' AND order_type IN ('wholesale', 'contractor')
    GROUP BY customer_id
)
QUALIFY position <= 20
