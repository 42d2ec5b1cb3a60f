-- Sales-weighted means over the SKUs that have an index.
-- uses: sku_price_index
SELECT date,
       if(grouping(category_l1) = 1, 'overall', 'category') AS index_type,
       coalesce(category_l1, 'ALL') AS dimension_value,
       sum(index * total_sales) / nullif(sum(total_sales) FILTER (index IS NOT NULL), 0) AS index,
       coalesce(sum(total_sales) FILTER (index IS NOT NULL), 0) / nullif(sum(total_sales), 0)
           AS matched_sales_share
FROM sku_price_index
GROUP BY GROUPING SETS ((date, category_l1), (date))
