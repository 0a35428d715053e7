SELECT product_id, product_name, category, brand, price, EffectiveDate FROM current_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.product_id = p.product_id)
