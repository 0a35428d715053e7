WITH firsts AS (
  SELECT customer_id, min(landed_at) < TIMESTAMPTZ '2022-01-01 00:00:00+00' AS is_old FROM raw_customers GROUP BY customer_id
), old AS (
  SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS surrogate_key, false AS is_new
  FROM firsts WHERE is_old
)
SELECT * FROM old
UNION ALL
SELECT customer_id, CAST((SELECT count(*) FROM old) + row_number() OVER (ORDER BY customer_id) AS BIGINT), true
FROM firsts WHERE NOT is_old
