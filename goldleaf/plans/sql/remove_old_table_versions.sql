WITH early_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY landed_at DESC, source_file DESC, total_amount ASC NULLS LAST, quantity ASC NULLS LAST,
               customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST) AS rn
    FROM bronze_orders_typed WHERE landed_at < TIMESTAMP '2023-01-01') t
  WHERE rn = 1
)
SELECT 1 AS version, count(*) AS orders, sum(total_amount) AS revenue, max(order_date) AS last_order_date FROM silver_orders
UNION ALL
SELECT 2, count(*), sum(total_amount),
       CAST(max(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(order_date, '%Y-%m-%d') END) AS TIMESTAMP)
FROM early_latest
