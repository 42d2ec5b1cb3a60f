-- Each product's last master row.
SELECT product_id, category_id, weight
FROM basket_products
WHERE product_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
