-- The first raw quote per day, SKU and shop.
SELECT *
FROM shop_quotes
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY date, sku_id, platform, shop_id)
