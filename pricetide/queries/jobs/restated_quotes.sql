-- The quotes with each redelivered day replaced by its latest delivery.
SELECT * FROM shop_quotes ANTI JOIN quote_redeliveries USING (date)
UNION ALL
SELECT * FROM quote_redeliveries QUALIFY load_date = max(load_date) OVER (PARTITION BY date)
