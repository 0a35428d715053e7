SELECT year, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT year, customer_id, count(*) AS n FROM silver_orders
      WHERE year IS NOT NULL AND customer_id IS NOT NULL GROUP BY year, customer_id) t
GROUP BY year
