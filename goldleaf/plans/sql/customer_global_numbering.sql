SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS position
FROM (SELECT DISTINCT customer_id FROM raw_customers) t
