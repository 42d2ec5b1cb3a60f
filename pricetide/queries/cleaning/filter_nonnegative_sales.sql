-- Raw quotes with usable sales.
SELECT * FROM shop_quotes WHERE sales >= 0
