-- The first valid quote per day, SKU and shop.
-- uses: valid_quotes
SELECT date, sku_id, platform, shop_id, ingest_seq, product_name, price, sales
FROM valid_quotes
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY date, sku_id, platform, shop_id)
