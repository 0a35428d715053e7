SELECT product_id, count(*) AS versions,
       count(*) FILTER (WHERE pos > 1 AND price IS DISTINCT FROM prev_price) AS price_changes,
       max(CASE WHEN pos = 1 THEN price END) AS first_price,
       max(CASE WHEN EndDate IS NULL THEN price END) AS current_price,
       max(CASE WHEN EndDate IS NULL THEN EffectiveDate END) AS last_change
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY EffectiveDate) AS prev_price,
             row_number() OVER (PARTITION BY product_id ORDER BY EffectiveDate) AS pos
      FROM product_versions) t
GROUP BY product_id
