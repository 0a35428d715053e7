SELECT product_id, product_name, category, brand, price, updated_at, discounted_price FROM product_stage
