-- uses: stg_orders
-- Sales per day and source in whole documents.
SELECT date, source_system, count(*) AS baskets, sum(size)::BIGINT AS lines, sum(value) AS total_revenue,
    {{ lines / baskets, 2 }} AS avg_basket_lines,
    {{ total_revenue / baskets, 0 }} AS avg_basket_value
FROM (
    SELECT order_date_day AS date, source_system, regexp_replace(order_id, '(?s)^(.+)_[^_]*$', '\1') AS document,
        count(*) AS size, sum(revenue) AS value
    FROM stg_orders GROUP BY ALL
)
GROUP BY date, source_system
