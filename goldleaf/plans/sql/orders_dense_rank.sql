SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS flag
FROM silver_orders
