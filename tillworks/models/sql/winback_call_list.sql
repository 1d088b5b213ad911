-- uses: customer_360
-- The customers who are slipping away, in the order to call them.
SELECT customer_id,
    row_number() OVER (ORDER BY crm_priority_score DESC, total_revenue DESC, customer_id) AS call_order,
    customer_name, phone, segment, health_status, crm_priority_score, total_revenue, days_overdue
FROM customer_360 LEFT JOIN raw_customers USING (customer_id)
WHERE needs_winback OR churn_probability >= 0.50
