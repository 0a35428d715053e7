SELECT CAST(year(timezone('UTC', landed_at)) AS INTEGER) AS landing_year, r.rule_name,
       count(*) FILTER (WHERE r.failed) AS failed_rows, count(*) FILTER (WHERE NOT r.failed) AS passed_rows, count(*) AS total_rows
FROM (SELECT landed_at, unnest([{'rule_name': 'rule 1', 'failed': product_id IS NULL},
                                {'rule_name': 'rule 2', 'failed': product_name IS NULL},
                                {'rule_name': 'all rules', 'failed': product_id IS NULL OR product_name IS NULL}]) AS r FROM raw_products)
GROUP BY ALL
