-- The rows that an import puts in the raw table.
-- uses: scan_quotes_csv
SELECT * EXCLUDE (file_name) FROM scan_quotes_csv
