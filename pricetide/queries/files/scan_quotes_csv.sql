-- The loadable rows of the import folder.
-- uses: scan_quote_csv
SELECT date, sku_id, product_name, category_l1, category_l2, brand, price, sales, file_name
FROM scan_quote_csv
WHERE reject_reason IS NULL
