SELECT customer_id, DimCustomerKey, email, state, create_date FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.customer_id = c.customer_id)
