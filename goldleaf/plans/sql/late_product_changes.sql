SELECT a.product_id, timezone('UTC', a.updated_at) AS updated_at, timezone('UTC', a.landed_at) AS landed_at,
       (SELECT timezone('UTC', max(b.updated_at)) FROM raw_products b
        WHERE b.product_id = a.product_id AND b.updated_at > a.updated_at AND b.landed_at < a.landed_at) AS overtaken_by
FROM raw_products a
WHERE a.product_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM raw_products b
              WHERE b.product_id = a.product_id AND b.updated_at > a.updated_at AND b.landed_at < a.landed_at)
