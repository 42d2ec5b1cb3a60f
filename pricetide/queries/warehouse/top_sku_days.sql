-- The ten best-selling rows of the warehouse's SKU summary.
-- uses: warehouse_import_job
SELECT row_number() OVER (
           ORDER BY total_sales DESC, date, sku_id NULLS FIRST, product_name,
                    category_l1 NULLS FIRST, category_l2 NULLS FIRST, brand NULLS FIRST
       )::INT AS place,
       date, sku_id, product_name, avg_price, total_sales
FROM warehouse_import_job
QUALIFY place <= 10
