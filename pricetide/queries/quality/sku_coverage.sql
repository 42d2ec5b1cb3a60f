-- The share of SKUs that survives cleaning.
-- uses: clean_quotes
SELECT 'sku_coverage' AS check_name, observed, coalesce(observed >= 0.8, false) AS passed
FROM (
    SELECT (SELECT count(DISTINCT sku_id) FROM clean_quotes) / nullif(count(DISTINCT sku_id), 0)
               AS observed
    FROM shop_quotes
)
