-- The three index levels stacked.
-- uses: overall_price_index
SELECT date, 'overall' AS index_type, 'ALL' AS dimension_value, index AS index_value, change_pct,
       100::DOUBLE AS base_value
FROM overall_price_index
UNION ALL
SELECT date, 'category', category, index, change_pct, 100 FROM category_price_index
UNION ALL
SELECT date, 'sku', sku_id, index, change_pct, base_price FROM sku_price_index
