-- Each product's last row in a leaf, with default weights for missing ones.
SELECT product_id, category_id, if(isfinite(weight), weight, 0.0001) AS product_weight,
       category_weight
FROM basket_products
JOIN (
    SELECT category_id, if(isfinite(weight), weight, 0.001) AS category_weight
    FROM basket_categories
    WHERE hierarchy = 3
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY category_id)
) USING (category_id)
WHERE product_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
