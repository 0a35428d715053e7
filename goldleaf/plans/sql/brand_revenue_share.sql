SELECT year, brand, revenue, revenue / sum(revenue) OVER (PARTITION BY year) AS share FROM (
  SELECT o.year, p.brand, sum(o.total_amount) AS revenue
  FROM silver_orders o LEFT JOIN current_products p ON o.product_id = p.product_id
  WHERE o.year IS NOT NULL AND o.total_amount IS NOT NULL GROUP BY o.year, p.brand) t
