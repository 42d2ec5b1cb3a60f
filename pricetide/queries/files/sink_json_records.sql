-- The SKU index, which a trip through JSON leaves unchanged.
-- uses: sku_price_index
SELECT * FROM sku_price_index
