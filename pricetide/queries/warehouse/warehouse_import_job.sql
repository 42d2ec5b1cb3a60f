-- The warehouse's SKU summary.
-- uses: clean_quotes_sql
SELECT date, sku_id, product_name, category_l1, category_l2, brand,
       avg(price) AS avg_price, sum(sales)::BIGINT AS total_sales, count(*) AS record_count
FROM clean_quotes_sql
GROUP BY ALL
