SELECT c.domains, count(*) AS orders, count(DISTINCT c.customer_id) AS buyers, sum(o.total_amount) AS revenue
FROM silver_orders o LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
GROUP BY c.domains
