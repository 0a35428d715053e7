WITH versions AS (
  SELECT customer_id, state, EffectiveDate, EndDate,
         min(EffectiveDate) OVER (PARTITION BY customer_id) AS first_effective
  FROM (SELECT *, lead(EffectiveDate) OVER (PARTITION BY customer_id ORDER BY EffectiveDate) AS EndDate FROM (
          SELECT customer_id, state, CAST(load_day AS TIMESTAMP) AS EffectiveDate,
                 (lag(load_day) OVER w IS NULL OR lag(email) OVER w IS DISTINCT FROM email
                  OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state
                  OR lag(domains) OVER w IS DISTINCT FROM domains OR lag(full_name) OVER w IS DISTINCT FROM full_name) AS is_version
          FROM (SELECT * FROM (
                  SELECT *, row_number() OVER (PARTITION BY customer_id, load_day ORDER BY email ASC NULLS LAST,
                         city ASC NULLS LAST, state ASC NULLS LAST, domains ASC NULLS LAST, full_name ASC NULLS LAST) AS rn
                  FROM customer_loads) x WHERE rn = 1) s
          WINDOW w AS (PARTITION BY customer_id ORDER BY load_day)) v
        WHERE is_version) t
)
SELECT v.state, o.year, count(*) AS orders, sum(o.total_amount) AS revenue
FROM silver_orders o
LEFT JOIN versions v ON o.customer_id = v.customer_id
  AND (v.EffectiveDate <= o.order_date OR v.EffectiveDate = v.first_effective)
  AND (v.EndDate IS NULL OR o.order_date < v.EndDate)
WHERE o.order_date IS NOT NULL
GROUP BY v.state, o.year
