-- Raw rows with a valid price, sales and name.
-- uses: load_raw_table
SELECT * FROM load_raw_table WHERE price > 0 AND sales >= 0 AND product_name <> ''
