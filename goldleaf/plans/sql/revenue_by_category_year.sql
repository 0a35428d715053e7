SELECT o.year, p.category, count(*) AS orders, CAST(sum(o.quantity) AS BIGINT) AS units, sum(o.total_amount) AS revenue
FROM silver_orders o LEFT JOIN current_products p ON o.product_id = p.product_id
WHERE o.year IS NOT NULL GROUP BY o.year, p.category
