-- Mean price p and units q per day, category and SKU.
-- uses: clean_quotes
SELECT date, category_l1 AS category, sku_id, avg(price) AS p, sum(sales) AS q
FROM clean_quotes
WHERE category_l1 IS NOT NULL
GROUP BY ALL
