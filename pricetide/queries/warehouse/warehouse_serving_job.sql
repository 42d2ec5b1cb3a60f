-- The warehouse's index table.
-- uses: index_long_table
SELECT * FROM index_long_table
