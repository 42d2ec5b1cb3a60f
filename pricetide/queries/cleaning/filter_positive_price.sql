-- Raw quotes with a usable price.
SELECT * FROM shop_quotes WHERE isfinite(price) AND price > 0
