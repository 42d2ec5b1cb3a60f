-- The product master after a trip through CSV, which has ids as text and no empty names.
SELECT product_id::VARCHAR AS product_id, nullif(product_name, '') AS product_name,
       category_id::VARCHAR AS category_id, weight
FROM basket_products
