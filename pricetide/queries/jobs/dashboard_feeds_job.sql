-- The records of the four dashboard feeds.
-- uses: overall_price_index, top_movers
SELECT 'sku_index' AS feed, date::VARCHAR AS date, category_l1 AS category, sku_id AS skuId,
       product_name AS productName, index, NULL::DOUBLE AS changePct
FROM sku_price_index
UNION ALL
SELECT 'overall_index', date::VARCHAR, NULL, NULL, NULL, index, change_pct FROM overall_price_index
UNION ALL
SELECT 'category_index', date::VARCHAR, category, NULL, NULL, index, change_pct
FROM category_price_index
UNION ALL
SELECT 'top_movers', date::VARCHAR, category_l1, sku_id, product_name, NULL, change_pct
FROM top_movers
