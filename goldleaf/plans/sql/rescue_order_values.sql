SELECT order_id, source_file, quantity, _rescued_data FROM bronze_orders_typed WHERE _rescued_data IS NOT NULL
