-- The twenty best-selling summary rows per day and category.
-- uses: sku_daily_summary
SELECT date, category_l1 AS category,
       row_number() OVER (
           PARTITION BY date, category_l1
           ORDER BY total_sales DESC, sku_id, product_name, category_l2, brand
       )::INT AS place,
       sku_id, product_name, avg_price, total_sales
FROM sku_daily_summary
QUALIFY place <= 20
