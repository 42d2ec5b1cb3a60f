-- Dated prices of basket products as percentages of their base price.
-- uses: cpi_basket
SELECT row_seq, date, product_id, category_id, price, base_price,
       price / nullif(base_price, 0) * 100 AS relative, product_weight
FROM dated_prices JOIN cpi_basket USING (product_id)
WHERE date IS NOT NULL
