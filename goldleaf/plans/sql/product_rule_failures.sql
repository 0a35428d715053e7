SELECT 'rule 1' AS rule_name, count(*) FILTER (WHERE product_id IS NULL) AS failed_rows,
       count(*) FILTER (WHERE product_id IS NOT NULL) AS passed_rows, count(*) AS total_rows FROM silver_products
UNION ALL
SELECT 'rule 2', count(*) FILTER (WHERE product_name IS NULL), count(*) FILTER (WHERE product_name IS NOT NULL), count(*)
FROM silver_products
UNION ALL
SELECT 'all rules', count(*) FILTER (WHERE product_id IS NULL OR product_name IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_name IS NOT NULL), count(*) FROM silver_products
