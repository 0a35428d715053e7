SELECT count(*) FILTER (WHERE c.customer_id IS NULL) AS NullCustomerFK,
       count(*) FILTER (WHERE p.product_id IS NULL) AS NullProductFK
FROM silver_orders o
LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
LEFT JOIN current_products p ON o.product_id = p.product_id
