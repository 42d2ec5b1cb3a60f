-- Promoted against regular quotes of the same SKUs.
-- uses: clean_quotes
WITH kinds AS (
    SELECT category_l1 AS category, sku_id, is_promo, avg(price) AS price, avg(sales) AS sales
    FROM clean_quotes GROUP BY ALL
)
SELECT category, count(*) AS sku_count,
       exp(avg(ln(promoted.price / regular.price))) AS price_ratio,
       sum(promoted.sales) / nullif(sum(regular.sales), 0) AS sales_ratio
FROM kinds AS promoted JOIN kinds AS regular USING (category, sku_id)
WHERE promoted.is_promo = 1 AND regular.is_promo = 0
GROUP BY category
