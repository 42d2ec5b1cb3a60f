-- The first quote that is neither invalid nor a spike, per day, SKU and shop.
-- uses: filter_price_spikes
SELECT * EXCLUDE (load_date)
FROM filter_price_spikes
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY date, sku_id, platform, shop_id)
