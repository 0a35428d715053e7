SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST, order_id ASC) AS INTEGER) AS flag
FROM silver_orders
