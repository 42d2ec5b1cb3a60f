-- Leaf products with their last price in the base date's file.
-- uses: leaf_products, dated_prices
SELECT product_id, category_id, price AS base_price, product_weight, category_weight
FROM leaf_products JOIN dated_prices USING (product_id)
WHERE date = DATE '2025-05-17'
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
