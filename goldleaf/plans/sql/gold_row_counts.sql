SELECT 'dimcustomers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dimproducts', count(*) FROM product_versions
UNION ALL SELECT 'factorders', count(*) FROM silver_orders
