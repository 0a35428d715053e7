SELECT year, CAST(rank AS INTEGER) AS rank, customer_id, spend, orders FROM (
  SELECT year, customer_id, spend, orders,
         row_number() OVER (PARTITION BY year ORDER BY round(spend, 4) DESC, customer_id ASC) AS rank
  FROM (SELECT year, customer_id, sum(total_amount) AS spend, count(*) AS orders FROM silver_orders
        WHERE year IS NOT NULL AND customer_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY year, customer_id) a) r
WHERE rank <= 10
