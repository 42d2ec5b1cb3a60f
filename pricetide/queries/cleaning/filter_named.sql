-- Raw quotes with a name.
SELECT * FROM shop_quotes WHERE product_name <> ''
