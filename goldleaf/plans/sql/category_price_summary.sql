SELECT category, count(*) AS products, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, count(*) FILTER (WHERE price <= 0) AS non_positive
FROM current_products GROUP BY category
