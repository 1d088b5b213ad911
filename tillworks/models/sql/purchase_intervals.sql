-- uses: known_customer_lines
-- The mean and spread of the days between each customer's purchases.
SELECT customer_id, count(*) AS active_days,
    {{ sum(gap) / count(gap), 2 }} AS avg_days_between_orders,
    round(stddev_samp(gap)::DECIMAL(38,11), 2)::DECIMAL(38,2) AS stddev_days_between_orders
FROM (
    SELECT customer_id, lead(day) OVER (PARTITION BY customer_id ORDER BY day) - day AS gap
    FROM (SELECT customer_id, order_date_day AS day FROM known_customer_lines GROUP BY ALL)
)
GROUP BY customer_id
