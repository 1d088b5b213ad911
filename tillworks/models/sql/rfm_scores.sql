-- uses: customer_metrics
-- Scores by exact fifths of the customer base.
SELECT *, concat(r_score, f_score, m_score)::INT AS rfm_code, r_score + f_score + m_score AS rfm_total
FROM (
    SELECT customer_id, recency_days, order_count, total_revenue,
        6 - (ntile(5) OVER (ORDER BY recency_days, customer_id))::INT AS r_score,
        (ntile(5) OVER (ORDER BY order_count, customer_id))::INT AS f_score,
        (ntile(5) OVER (ORDER BY total_revenue, customer_id))::INT AS m_score
    FROM customer_metrics
)
