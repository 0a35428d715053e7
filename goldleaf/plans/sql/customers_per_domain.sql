SELECT domains, count(customer_id) AS total_customers FROM silver_customers GROUP BY domains
