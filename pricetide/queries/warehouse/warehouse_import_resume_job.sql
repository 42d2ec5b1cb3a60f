-- What each file contributes when it is loaded exactly once.
-- uses: scan_quote_csv
SELECT file_name, count(date) AS loaded_rows, count(reject_reason) AS rejected_rows,
       coalesce(sum(sales), 0)::BIGINT AS total_sales,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT file_name FROM quote_records) LEFT JOIN scan_quote_csv USING (file_name)
GROUP BY file_name
