-- The weighted mean of the categories present on each day.
-- uses: cpi_category_index
SELECT date, coalesce(sum(index * category_weight), 0) / nullif(sum(category_weight), 0) AS index,
       sum(price_count)::BIGINT AS price_count, count(*) AS category_count
FROM cpi_category_index
GROUP BY date
