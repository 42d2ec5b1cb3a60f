-- The quotes that arrived no later than the day they are for.
SELECT * FROM shop_quotes WHERE load_date <= date
