-- SKU days per day.
-- uses: sku_daily_summary
SELECT date,
       round_even(sum(round(avg_price * 100)::HUGEINT) / count(*), 0) / 100 AS avg_price,
       sum(total_sales)::BIGINT AS total_sales,
       count(DISTINCT sku_id) AS total_skus,
       sum(record_count)::BIGINT AS total_records,
       min(min_price) AS min_price,
       max(max_price) AS max_price
FROM sku_daily_summary
GROUP BY date
