-- Valid quotes priced at most ten times their median.
-- uses: sku_median_price
SELECT * EXCLUDE (median_price) FROM sku_median_price WHERE price <= 10 * median_price
