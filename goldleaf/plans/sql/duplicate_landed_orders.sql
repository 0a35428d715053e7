SELECT order_id, count(*) AS landings, count(DISTINCT source_file) AS files,
       count(DISTINCT struct_pack(c := customer_id, p := product_id, d := order_date, q := quantity, a := total_amount)) AS versions,
       CASE WHEN count(DISTINCT struct_pack(c := customer_id, p := product_id, d := order_date, q := quantity, a := total_amount)) > 1 THEN 'correction'
            WHEN count(DISTINCT source_file) > 1 THEN 'redelivery' ELSE 'repeat' END AS kind,
       timezone('UTC', min(landed_at)) AS first_landed, timezone('UTC', max(landed_at)) AS last_landed
FROM raw_orders GROUP BY order_id HAVING count(*) >= 2
