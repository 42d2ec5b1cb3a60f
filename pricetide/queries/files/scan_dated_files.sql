-- The rows of the dated price files after a trip through CSV.
-- uses: dated_prices
SELECT daily_prices.file_name, daily_prices.product_id::VARCHAR AS product_id,
       daily_prices.price, date
FROM daily_prices JOIN dated_prices USING (row_seq)
WHERE date IS NOT NULL
