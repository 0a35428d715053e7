WITH buyers AS (
  SELECT customer_id, CAST(max(order_date) AS DATE) AS last_order_date, count(*) AS orders,
         CAST(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS spend
  FROM silver_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
)
SELECT customer_id, last_order_date, orders, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM buyers
