WITH versions AS (
  SELECT *, min(EffectiveDate) OVER (PARTITION BY product_id) AS first_effective FROM product_versions
)
SELECT o.order_id, o.product_id, o.order_date, o.quantity, v.price AS version_price,
       v.price * o.quantity AS value_at_order_price,
       CASE WHEN v.price IS NOT NULL AND c.price IS NOT NULL THEN v.price <> c.price END AS price_changed
FROM silver_orders o
LEFT JOIN versions v ON o.product_id = v.product_id
  AND (v.EffectiveDate <= o.order_date OR v.EffectiveDate = v.first_effective)
  AND (v.EndDate IS NULL OR o.order_date < v.EndDate)
LEFT JOIN current_products c ON o.product_id = c.product_id
WHERE o.order_date IS NOT NULL
