SELECT 'orders' AS dataset, CAST(landed_at AS DATE) AS landing_day, 'quantity' AS column_name, count(*) AS rows
FROM bronze_orders_typed WHERE _rescued_data IS NOT NULL
GROUP BY 2
