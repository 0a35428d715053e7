SELECT r.load_day, r.rows, s.customers, s.new_customers, s.changed, s.unchanged
FROM (SELECT load_day, count(*) AS rows FROM customer_loads GROUP BY load_day) r
JOIN (
  SELECT load_day, count(*) AS customers,
         count(*) FILTER (WHERE prev_day IS NULL) AS new_customers,
         count(*) FILTER (WHERE prev_day IS NOT NULL AND differs) AS changed,
         count(*) FILTER (WHERE prev_day IS NOT NULL AND NOT differs) AS unchanged
  FROM (
    SELECT load_day, customer_id,
           lag(load_day) OVER w AS prev_day,
           (lag(email) OVER w IS DISTINCT FROM email OR lag(city) OVER w IS DISTINCT FROM city
            OR lag(state) OVER w IS DISTINCT FROM state OR lag(domains) OVER w IS DISTINCT FROM domains
            OR lag(full_name) OVER w IS DISTINCT FROM full_name) AS differs
    FROM (SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id, load_day ORDER BY email ASC NULLS LAST,
                   city ASC NULLS LAST, state ASC NULLS LAST, domains ASC NULLS LAST, full_name ASC NULLS LAST) AS rn
            FROM customer_loads) x WHERE rn = 1) s
    WINDOW w AS (PARTITION BY customer_id ORDER BY load_day)) m
  GROUP BY load_day) s ON r.load_day = s.load_day
