-- Each series over its own mean for July 2023.
-- uses: index_long_table
WITH daily AS (
    SELECT index_type, dimension_value, date, avg(index_value) AS index_value
    FROM index_long_table WHERE index_value IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * index_value / nullif(reference_value, 0) AS rebased_value
FROM daily
LEFT JOIN (
    SELECT index_type, dimension_value, avg(index_value) AS reference_value
    FROM daily WHERE date BETWEEN DATE '2023-07-01' AND DATE '2023-07-31' GROUP BY ALL
) USING (index_type, dimension_value)
