-- Sales-weighted price relatives within each platform, subcategory and brand.
-- uses: clean_quotes
WITH cells AS (
    SELECT dimension, dimension_value, date, sku_id, avg(price) AS p, sum(sales) AS q
    FROM clean_quotes UNPIVOT (dimension_value FOR dimension IN (platform, category_l2, brand))
    GROUP BY ALL
)
SELECT dimension, dimension_value, cells.date, count(*) AS matched_skus,
       sum(cells.q)::BIGINT AS total_sales,
       100 * sum(cells.q * cells.p / base.p) / nullif(sum(cells.q), 0) AS index
FROM cells JOIN cells AS base USING (dimension, dimension_value, sku_id)
WHERE base.date = DATE '2023-06-01'
GROUP BY ALL
