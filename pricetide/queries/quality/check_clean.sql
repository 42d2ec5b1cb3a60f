-- Clean quotes that break a cleaning rule.
-- uses: clean_quotes
SELECT check_name, observed::DOUBLE AS observed, observed = 0 AS passed
FROM (
    SELECT count(*) FILTER (NOT price > 0) AS clean_bad_price,
           count(*) FILTER (sales < 0) AS clean_bad_sales,
           count(*) FILTER (coalesce(product_name, '') = '') AS clean_bad_name
    FROM clean_quotes
) UNPIVOT (observed FOR check_name IN (clean_bad_price, clean_bad_sales, clean_bad_name))
