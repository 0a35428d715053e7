SELECT product_id, product_name, category, brand, price, EffectiveDate FROM product_versions
WHERE EffectiveDate <= TIMESTAMP '2023-07-01 00:00:00'
  AND (EndDate IS NULL OR EndDate > TIMESTAMP '2023-07-01 00:00:00')
