SELECT order_date, count(*) AS rows FROM raw_orders
WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(order_date, '%Y-%m-%d') IS NOT NULL, false)
GROUP BY order_date
