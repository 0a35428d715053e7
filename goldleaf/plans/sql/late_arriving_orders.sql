SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE f.first_landed > o.order_date + INTERVAL 30 DAY) AS late_orders,
       count(*) FILTER (WHERE f.first_landed > o.order_date + INTERVAL 30 DAY) / count(*) AS late_share,
       CAST(max(CASE WHEN f.first_landed > o.order_date + INTERVAL 30 DAY
                     THEN date_diff('day', CAST(o.order_date AS DATE), CAST(f.first_landed AS DATE)) END) AS INTEGER) AS max_delay_days
FROM silver_orders o
JOIN (SELECT order_id, timezone('UTC', min(landed_at)) AS first_landed FROM raw_orders GROUP BY order_id) f
  ON o.order_id = f.order_id
WHERE o.order_date IS NOT NULL GROUP BY 1
