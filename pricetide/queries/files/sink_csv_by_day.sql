-- The raw quotes of the index period after a trip through CSV, which reads empty text as null.
SELECT ingest_seq, date,
       nullif(COLUMNS(['sku_id', 'product_id', 'product_name', 'category_l1', 'category_l2',
                       'brand', 'platform', 'shop_id']), ''),
       price, sales, is_promo, collect_time
FROM shop_quotes
WHERE date BETWEEN DATE '2023-06-01' AND DATE '2026-05-31'
