-- For each request, its days' top categories and their twenty best sellers in the imported files.
-- uses: category_ranking, warehouse_import_job
WITH sellers AS (
    SELECT date, category_l1 AS category, sku_id, product_name, avg_price, total_sales,
           row_number() OVER (
               PARTITION BY date, category_l1
               ORDER BY total_sales DESC, sku_id NULLS FIRST, product_name,
                        category_l2 NULLS FIRST, brand NULLS FIRST) AS seller_place
    FROM warehouse_import_job
    QUALIFY seller_place <= 20
), requested AS (
    SELECT request, date, dimension_value AS category, place AS category_place, index_value, change_pct
    FROM category_ranking, (VALUES ('all'), ('day'), ('day_category')) AS requests(request)
    WHERE request = 'all'
       OR date = DATE '2023-06-30' AND (request = 'day' OR dimension_value = '通讯影音')
)
SELECT requested.*, coalesce(seller_place, 0)::INT AS sku_place,
       sku_id, product_name, avg_price, total_sales
FROM requested LEFT JOIN sellers USING (date, category)
