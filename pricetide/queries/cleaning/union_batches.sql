-- All deliveries stacked.
SELECT * FROM shop_quotes UNION ALL SELECT * FROM quote_redeliveries
