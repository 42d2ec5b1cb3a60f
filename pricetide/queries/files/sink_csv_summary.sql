-- The SKU summary after a trip through CSV, which reads empty text as null.
-- uses: sku_daily_summary
SELECT date, nullif(COLUMNS(['sku_id', 'product_name', 'category_l1', 'category_l2', 'brand']), ''),
       avg_price, total_sales, shop_count, record_count, min_price, max_price
FROM sku_daily_summary
