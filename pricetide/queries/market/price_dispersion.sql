-- The range of offers for each SKU and day.
-- uses: clean_quotes
SELECT date, sku_id, count(*) AS offer_count,
       min(price) AS low_price, median(price) AS median_price, max(price) AS high_price,
       max(price) / min(price) AS spread_ratio,
       first(platform ORDER BY price, ingest_seq) AS cheapest_platform,
       first(shop_id ORDER BY price, ingest_seq) AS cheapest_shop_id
FROM clean_quotes
GROUP BY date, sku_id
HAVING count(*) >= 2
