-- The published fixed-weight series.
-- uses: cpi_overall_index
SELECT * FROM cpi_overall_index
