SELECT dataset, CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(DISTINCT source_file) AS files, count(*) AS rows
FROM (SELECT 'orders' AS dataset, landed_at, source_file FROM raw_orders
      UNION ALL SELECT 'customers', landed_at, source_file FROM raw_customers
      UNION ALL SELECT 'products', landed_at, source_file FROM raw_products
      UNION ALL SELECT 'regions', landed_at, source_file FROM raw_regions) t
GROUP BY 1, 2
