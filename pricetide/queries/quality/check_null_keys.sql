-- Raw quotes that lack a key or lie outside the index period.
SELECT check_name, observed::DOUBLE AS observed, observed = 0 AS passed
FROM (
    SELECT count(*) - count(date) AS null_date,
           count(*) - count(sku_id) AS null_sku_id,
           count(*) - count(platform) AS null_platform,
           count(*) FILTER (date NOT BETWEEN DATE '2023-06-01' AND DATE '2026-05-31')
               AS date_out_of_range
    FROM shop_quotes
) UNPIVOT (observed FOR check_name IN (null_date, null_sku_id, null_platform, date_out_of_range))
