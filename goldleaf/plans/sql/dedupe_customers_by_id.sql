SELECT customer_id, first_name, last_name, email, city, state, source_file, landed_at FROM (
  SELECT customer_id, first_name, last_name, email, city, state, source_file, timezone('UTC', landed_at) AS landed_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, first_name ASC NULLS LAST,
           last_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
           source_file ASC NULLS LAST) AS rn
  FROM raw_customers) t
WHERE rn = 1
