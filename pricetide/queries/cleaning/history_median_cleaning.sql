-- Cleaning against each SKU's median over all days.
-- uses: valid_quotes
SELECT ingest_seq, date, sku_id, platform, shop_id, price, sales, median_price
FROM valid_quotes
JOIN (
    SELECT sku_id,
           (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (SELECT sku_id, list_sort(list(price)) AS prices FROM valid_quotes GROUP BY ALL)
) USING (sku_id)
WHERE price <= 10 * median_price
QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY date, sku_id, platform, shop_id)
