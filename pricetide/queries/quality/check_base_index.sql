-- The overall index on the base date.
-- uses: overall_price_index
SELECT 'base_index' AS check_name, max(index) AS observed,
       coalesce(abs(max(index) - 100) < 0.01, false) AS passed
FROM overall_price_index
WHERE date = DATE '2023-06-01'
