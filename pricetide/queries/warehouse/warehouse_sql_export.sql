-- Monthly brand turnover.
-- uses: clean_quotes_sql
SELECT (year(date) * 100 + month(date))::INT AS year_month, brand, count(*) AS quote_count,
       sum(sales)::BIGINT AS total_sales, sum(price * sales) AS revenue
FROM clean_quotes_sql
GROUP BY ALL
