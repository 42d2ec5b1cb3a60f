-- The SKUs with at least a hundredth of their category's units.
-- uses: valid_quotes
SELECT category_l1 AS category, sku_id, sum(sales)::BIGINT AS units_estimate,
       (sum(sum(sales)) OVER (PARTITION BY category_l1))::BIGINT AS category_units
FROM valid_quotes
WHERE category_l1 IS NOT NULL
GROUP BY category_l1, sku_id
QUALIFY category_units > 0 AND 100 * sum(sales) >= category_units
