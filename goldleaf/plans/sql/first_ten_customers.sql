SELECT customer_id, email, city, state, domains, full_name, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY email ASC NULLS LAST, city ASC NULLS LAST,
         state ASC NULLS LAST, domains ASC NULLS LAST, full_name ASC NULLS LAST, landed_at ASC NULLS LAST) AS rn
  FROM silver_customers) t
WHERE rn = 1 ORDER BY customer_id LIMIT 10
