-- SKU days per day and category.
-- uses: sku_daily_summary
SELECT date, category_l1 AS category,
       round_even(sum(round(avg_price * 100)::HUGEINT) / count(*), 0) / 100 AS avg_price,
       sum(total_sales)::BIGINT AS total_sales,
       count(DISTINCT sku_id) AS sku_count,
       sum(record_count)::BIGINT AS record_count,
       min(min_price) AS min_price,
       max(max_price) AS max_price
FROM sku_daily_summary
GROUP BY date, category_l1
