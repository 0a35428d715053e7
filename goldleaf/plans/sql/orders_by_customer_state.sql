SELECT c.state, o.year, count(*) AS orders, sum(o.total_amount) AS revenue
FROM silver_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
WHERE o.year IS NOT NULL GROUP BY c.state, o.year
