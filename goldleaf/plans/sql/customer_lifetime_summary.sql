SELECT o.customer_id, count(*) AS orders, sum(o.total_amount) AS spend, avg(o.total_amount) AS avg_amount,
       min(o.order_date) AS first_order, max(o.order_date) AS last_order,
       bool_or(c.customer_id IS NOT NULL) AS known
FROM silver_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
