-- Each leaf's share of the day's weights, times its distance from 100.
-- uses: cpi_category_index
SELECT *, weight_share * (coalesce(index, 0) - 100) + 0 AS points
FROM (
    SELECT date, category_id, index,
           category_weight / nullif(sum(category_weight) OVER (PARTITION BY date), 0)
               AS weight_share
    FROM cpi_category_index
)
