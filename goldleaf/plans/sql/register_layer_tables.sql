SELECT 'silver.orders_silver' AS table_name, count(*) AS row_count FROM silver_orders
UNION ALL SELECT 'silver.customers_silver', count(*) FROM silver_customers
UNION ALL SELECT 'silver.products_silver', count(*) FROM silver_products
UNION ALL SELECT 'silver.regions_silver', count(*) FROM raw_regions
