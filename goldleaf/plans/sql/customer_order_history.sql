SELECT o.order_id, o.order_date, o.quantity, o.total_amount, p.product_name, p.category, p.brand
FROM silver_orders o LEFT JOIN current_products p ON o.product_id = p.product_id
WHERE o.customer_id = 'C000000000042'
