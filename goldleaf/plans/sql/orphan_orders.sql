SELECT order_id, customer_id, product_id, missing_customer, missing_product FROM (
  SELECT o.order_id, o.customer_id, o.product_id,
         c.customer_id IS NULL AS missing_customer, p.product_id IS NULL AS missing_product
  FROM silver_orders o
  LEFT JOIN dim_customers c ON o.customer_id = c.customer_id
  LEFT JOIN current_products p ON o.product_id = p.product_id) t
WHERE missing_customer OR missing_product
