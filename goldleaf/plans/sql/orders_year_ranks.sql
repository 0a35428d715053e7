SELECT order_id, year, total_amount,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS flag,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS rank_flag,
       CAST(row_number() OVER (PARTITION BY year ORDER BY total_amount DESC NULLS LAST, order_id ASC) AS INTEGER) AS row_flag
FROM silver_orders
