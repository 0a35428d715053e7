SELECT m.month, m.orders, m.revenue, p.revenue AS prev_revenue,
       sum(m.revenue) OVER (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
             coalesce(sum(total_amount), 0.0) AS revenue
      FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1) m
LEFT JOIN (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, coalesce(sum(total_amount), 0.0) AS revenue
           FROM silver_orders WHERE order_date IS NOT NULL GROUP BY 1) p
  ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
