-- The old series through 2026-01-01, then the revised basket's series scaled to meet it.
-- uses: unrounded_cpi, revised_leaf_products
WITH new_basket AS (
    SELECT revised_leaf_products.*, price AS base_price
    FROM revised_leaf_products JOIN dated_prices USING (product_id)
    WHERE date = DATE '2026-01-01'
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id)
), new_categories AS (
    SELECT date, category_id, category_weight,
           coalesce(sum(price / nullif(base_price, 0) * 100 * product_weight), 0)
               / nullif(sum(product_weight), 0) AS index
    FROM dated_prices JOIN new_basket USING (product_id)
    GROUP BY ALL
), new_series AS (
    SELECT date,
           coalesce(sum(index * category_weight), 0) / nullif(sum(category_weight), 0) AS index
    FROM new_categories GROUP BY date
)
SELECT date, 'old' AS basket, index FROM unrounded_cpi WHERE date <= DATE '2026-01-01'
UNION ALL
SELECT date, 'new',
       (SELECT index FROM unrounded_cpi WHERE date = DATE '2026-01-01') * index
           / nullif((SELECT index FROM new_series WHERE date = DATE '2026-01-01'), 0)
FROM new_series
WHERE date > DATE '2026-01-01'
