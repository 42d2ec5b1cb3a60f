-- Monthly mean indices against those one and twelve months earlier.
-- uses: cpi_category_index
WITH monthly AS (
    SELECT category_id, date_trunc('month', date)::DATE AS month, count(*) AS day_count,
           avg(index) AS mean_index
    FROM cpi_category_index WHERE index IS NOT NULL GROUP BY ALL
)
SELECT monthly.*,
       100 * monthly.mean_index / nullif(last_month.mean_index, 0) AS month_on_month,
       100 * monthly.mean_index / nullif(last_year.mean_index, 0) AS year_on_year
FROM monthly
LEFT JOIN monthly AS last_month
    ON last_month.category_id = monthly.category_id
   AND last_month.month = monthly.month - INTERVAL 1 MONTH
LEFT JOIN monthly AS last_year
    ON last_year.category_id = monthly.category_id
   AND last_year.month = monthly.month - INTERVAL 12 MONTH
