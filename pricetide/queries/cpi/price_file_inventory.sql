-- Counts per price file, and the gap to the dated file before it.
-- uses: dated_prices
SELECT file_name, date, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       count(product_id) - count(DISTINCT product_id) AS repeat_rows,
       count(*) FILTER (product_id IS NULL OR price IS NULL OR price <= 0) AS unusable_rows,
       (date - lag(date) OVER (ORDER BY date NULLS LAST) - 1)::INT AS missing_days_before
FROM dated_prices
GROUP BY file_name, date
