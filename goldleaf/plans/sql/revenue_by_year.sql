SELECT year, count(*) AS orders, count(total_amount) AS orders_with_amount, sum(total_amount) AS revenue,
       avg(total_amount) AS avg_amount, count(DISTINCT customer_id) AS buyers
FROM silver_orders WHERE year IS NOT NULL GROUP BY year
