-- Valid quotes with the median price of their SKU and day.
-- uses: valid_quotes
SELECT valid_quotes.*, median_price
FROM valid_quotes
JOIN (
    SELECT date, sku_id,
           (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (SELECT date, sku_id, list_sort(list(price)) AS prices FROM valid_quotes GROUP BY ALL)
) USING (date, sku_id)
