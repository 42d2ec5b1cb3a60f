-- Daily totals after each step of cleaning.
-- uses: clean_quotes
SELECT date, light_rows, full_rows,
       light_rows - unspiked_rows AS spike_rows, unspiked_rows - full_rows AS repeat_rows,
       light_sales, full_sales, light_avg_price, full_avg_price
FROM (
    SELECT date, count(*) AS light_rows, sum(sales)::BIGINT AS light_sales,
           avg(price) AS light_avg_price
    FROM valid_quotes GROUP BY date
)
JOIN (SELECT date, count(*) AS unspiked_rows FROM filter_price_spikes GROUP BY date) USING (date)
JOIN (
    SELECT date, count(*) AS full_rows, sum(sales)::BIGINT AS full_sales,
           avg(price) AS full_avg_price
    FROM clean_quotes GROUP BY date
) USING (date)
