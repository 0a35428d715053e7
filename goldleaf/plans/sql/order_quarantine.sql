SELECT order_id, source_file, landed_at, reasons FROM (
  SELECT order_id, source_file, landed_at,
         concat_ws(',',
           CASE WHEN customer_id IS NULL THEN 'no_customer' END,
           CASE WHEN product_id IS NULL THEN 'no_product' END,
           CASE WHEN NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND TRY_STRPTIME(order_date, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' END,
           CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
           CASE WHEN total_amount IS NULL OR total_amount <= 0 THEN 'bad_amount' END) AS reasons
  FROM bronze_orders_typed) t
WHERE reasons <> ''
