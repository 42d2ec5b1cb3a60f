-- The extent of every published series.
-- uses: index_long_table, cpi_overall_index
SELECT index_type, dimension_value, count(DISTINCT date) AS day_count,
       min(date) AS first_date, max(date) AS last_date,
       min(index_value) AS min_index, max(index_value) AS max_index
FROM (
    SELECT index_type, dimension_value, date, index_value FROM index_long_table
    UNION ALL
    SELECT 'cpi', 'ALL', date, index FROM cpi_overall_index
)
GROUP BY ALL
