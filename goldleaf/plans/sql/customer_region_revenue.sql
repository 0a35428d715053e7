WITH latest AS (
  SELECT customer_id, region_id FROM raw_customer_regions
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, source_file DESC, region_id ASC NULLS LAST) = 1
),
member AS (
  SELECT c.customer_id, r.region_id FROM dim_customers c
  LEFT JOIN latest l ON l.customer_id = c.customer_id LEFT JOIN raw_regions r ON r.region_id = l.region_id
),
region AS (SELECT region_id, region FROM raw_regions UNION ALL SELECT NULL, NULL),
bought AS (
  SELECT m.region_id, count(*) AS orders, sum(o.total_amount) AS revenue
  FROM silver_orders o LEFT JOIN member m ON m.customer_id = o.customer_id GROUP BY m.region_id
)
SELECT r.region_id, r.region, (SELECT count(*) FROM member m WHERE m.region_id IS NOT DISTINCT FROM r.region_id) AS customers,
       coalesce(b.orders, 0) AS orders, b.revenue
FROM region r LEFT JOIN bought b ON b.region_id IS NOT DISTINCT FROM r.region_id
