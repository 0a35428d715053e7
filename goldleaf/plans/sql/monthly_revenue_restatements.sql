WITH report_months AS (
  SELECT DISTINCT date_trunc('month', landed_at) AS report_month FROM bronze_orders_typed
),
landed_by_then AS (
  SELECT r.report_month, b.*, row_number() OVER (
           PARTITION BY r.report_month, order_id
           ORDER BY landed_at DESC, source_file DESC, total_amount ASC NULLS LAST, quantity ASC NULLS LAST,
                    customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST) AS rn
  FROM report_months r JOIN bronze_orders_typed b ON b.landed_at < r.report_month + INTERVAL 1 MONTH
),
states AS (
  SELECT report_month,
         date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  THEN TRY_STRPTIME(order_date, '%Y-%m-%d') END) AS order_month,
         count(*) AS orders,
         sum(CASE WHEN isfinite(total_amount) THEN CAST(total_amount AS DECIMAL(18,2)) ELSE 0 END) AS revenue
  FROM landed_by_then WHERE rn = 1 GROUP BY ALL
),
every_month AS (
  SELECT m.order_month, r.report_month, coalesce(s.orders, 0) AS orders, coalesce(s.revenue, 0) AS revenue
  FROM (SELECT DISTINCT order_month FROM states WHERE order_month IS NOT NULL) m CROSS JOIN report_months r
  LEFT JOIN states s ON s.order_month = m.order_month AND s.report_month = r.report_month
),
compared AS (
  SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(revenue, 1, 0) OVER w AS revenue_before
  FROM every_month WINDOW w AS (PARTITION BY order_month ORDER BY report_month)
)
SELECT CAST(order_month AS DATE) AS order_month, CAST(report_month AS DATE) AS report_month, orders,
       CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(revenue - revenue_before AS DECIMAL(18,2)) AS revenue_change
FROM compared WHERE orders <> orders_before OR revenue <> revenue_before
