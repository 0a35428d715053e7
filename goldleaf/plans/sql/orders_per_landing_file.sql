SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows, count(DISTINCT order_id) AS distinct_orders,
       count(_rescued_data) AS rescued_rows,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND TRY_STRPTIME(order_date, '%Y-%m-%d') IS NOT NULL, false)) AS bad_dates
FROM bronze_orders_typed GROUP BY source_file
