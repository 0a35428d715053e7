WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM silver_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c ON a.customer_id = c.customer_id JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
