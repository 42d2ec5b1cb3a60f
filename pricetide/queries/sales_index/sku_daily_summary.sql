-- Clean quotes per day, SKU and label. Prices are counted in millionths, so halves are exact.
-- uses: clean_quotes
SELECT date, sku_id, product_name, category_l1, category_l2, brand,
       round_even(sum(millionths) / (count(*) * 10000), 0) / 100 AS avg_price,
       sum(sales)::BIGINT AS total_sales,
       count(DISTINCT shop_id) AS shop_count,
       count(*) AS record_count,
       round_even(min(millionths) / 10000, 0) / 100 AS min_price,
       round_even(max(millionths) / 10000, 0) / 100 AS max_price
FROM (SELECT *, (price::DECIMAL(30, 6) * 1000000)::HUGEINT AS millionths FROM clean_quotes)
WHERE category_l1 IS NOT NULL AND category_l2 IS NOT NULL AND brand IS NOT NULL
GROUP BY ALL
