SELECT c.year, c.category, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue IS NOT NULL AND p.revenue <> 0 AND c.revenue IS NOT NULL
            THEN (c.revenue - p.revenue) / p.revenue END AS growth
FROM (SELECT o.year, pr.category, sum(o.total_amount) AS revenue
      FROM silver_orders o LEFT JOIN current_products pr ON o.product_id = pr.product_id
      WHERE o.year IS NOT NULL GROUP BY o.year, pr.category) c
LEFT JOIN (SELECT o.year, pr.category, sum(o.total_amount) AS revenue
           FROM silver_orders o LEFT JOIN current_products pr ON o.product_id = pr.product_id
           WHERE o.year IS NOT NULL GROUP BY o.year, pr.category) p
  ON p.year = c.year - 1 AND p.category IS NOT DISTINCT FROM c.category
