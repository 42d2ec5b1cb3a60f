-- The issues of each master row.
-- uses: dated_prices
WITH sound_bases AS (
    SELECT product_id FROM dated_prices
    WHERE date = DATE '2025-05-17'
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id) AND price > 0
), entities AS (
    SELECT 'basket_categories' AS table_name, row_seq, category_id AS entity_id, weight,
           [if(parent_id IS NOT NULL
               AND (parent_id IN (SELECT category_id FROM basket_categories)) IS NOT TRUE,
               'unknown_parent', NULL)] AS own_issues
    FROM basket_categories
    UNION ALL
    SELECT 'basket_products', row_seq, product_id, weight,
           [if(category_id IN (SELECT category_id FROM basket_categories WHERE hierarchy = 3),
               NULL, 'not_in_leaf'),
            if(product_id IN (SELECT product_id FROM sound_bases), NULL, 'no_base_price')]
    FROM basket_products
), judged AS (
    SELECT *, if(entity_id IS NULL, ['null_id'], own_issues || [
        if(row_seq < max(row_seq) OVER (PARTITION BY table_name, entity_id), 'repeated_id', NULL),
        if(isfinite(weight), NULL, 'missing_weight'),
        if(isfinite(weight) AND weight <= 0, 'nonpositive_weight', NULL)
    ]) AS issues
    FROM entities
)
SELECT * FROM (SELECT table_name, row_seq, unnest(issues) AS issue, entity_id FROM judged)
WHERE issue IS NOT NULL
