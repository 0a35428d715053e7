SELECT month, new_customers, CAST(sum(new_customers) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_customers
FROM (SELECT CAST(date_trunc('month', first_order) AS DATE) AS month, count(*) AS new_customers
      FROM (SELECT customer_id, min(order_date) AS first_order FROM silver_orders
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id) f
      GROUP BY 1) m
