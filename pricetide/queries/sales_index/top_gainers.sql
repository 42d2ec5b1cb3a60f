-- Each day's 25 highest changes.
-- uses: sku_price_index
SELECT *, 'gain' AS side, row_number() OVER (
    PARTITION BY date
    ORDER BY change_pct DESC, sku_id, product_name, category_l1, category_l2, brand,
             base_price NULLS FIRST, prev NULLS FIRST
)::INT AS place
FROM sku_price_index
WHERE date <> DATE '2023-06-01'
QUALIFY place <= 25
