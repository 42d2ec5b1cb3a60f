-- The quotes that pass every row-level rule.
SELECT *
FROM shop_quotes
WHERE date BETWEEN DATE '2023-06-01' AND DATE '2026-05-31'
  AND sku_id IS NOT NULL AND isfinite(price) AND price > 0 AND sales >= 0 AND product_name <> ''
