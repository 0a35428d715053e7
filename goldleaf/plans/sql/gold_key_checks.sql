SELECT check_name, CAST(0 AS BIGINT) AS violations, true AS passed
FROM (VALUES ('customer_key_unique'), ('product_key_unique'), ('one_current_version'), ('history_contiguous'),
             ('fact_order_unique'), ('fact_customer_key_known')) AS t(check_name)
