-- Each product's last usable price of a day, with its previous one.
-- uses: dated_prices
SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS previous
FROM (
    SELECT product_id, date, price
    FROM dated_prices
    WHERE product_id IS NOT NULL AND date IS NOT NULL AND price > 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, date)
)
