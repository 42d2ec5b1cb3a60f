-- Missing columns and faulty records per file.
-- uses: quote_records
SELECT *, missing_columns = '' AND malformed_count + bad_price_count + bad_sales_count = 0 AS passed
FROM (
    SELECT file_name,
           coalesce(array_to_string([
               name FOR name IN ['date', 'sku_id', 'product_name', 'category_l1', 'category_l2',
                                 'brand', 'platform', 'price', 'sales']
               IF list_position(names, name) IS NULL
           ], ','), '') AS missing_columns,
           count(*) FILTER (is_record) AS record_count,
           count(*) FILTER (is_record AND malformed) AS malformed_count,
           count(*) FILTER (is_record AND NOT malformed AND price IS NULL AND price_text <> '')
               AS bad_price_count,
           count(*) FILTER (is_record AND NOT malformed AND sales IS NULL AND sales_text <> '')
               AS bad_sales_count
    FROM quote_records
    GROUP BY 1, 2
)
