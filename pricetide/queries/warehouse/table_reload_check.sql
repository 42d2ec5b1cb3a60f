-- Control totals of all clean quotes, and of the first fifty.
-- uses: head_sample
SELECT 'full' AS load_name, count(*) AS row_count, avg(price) AS avg_price,
       sum(sales)::BIGINT AS total_sales
FROM clean_quotes
UNION ALL
SELECT 'sample', count(*), avg(price), sum(sales)::BIGINT FROM head_sample
