SELECT year, CAST(rank AS INTEGER) AS rank, product_id, revenue, orders FROM (
  SELECT year, product_id, revenue, orders,
         row_number() OVER (PARTITION BY year ORDER BY round(revenue, 4) DESC, product_id ASC) AS rank
  FROM (SELECT year, product_id, sum(total_amount) AS revenue, count(*) AS orders FROM silver_orders
        WHERE year IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY year, product_id) a) r
WHERE rank <= 10
