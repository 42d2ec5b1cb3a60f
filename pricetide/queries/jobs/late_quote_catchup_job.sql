-- The market summary, with the number of runs that brought quotes for each day.
-- uses: overall_daily_summary
SELECT date, avg_price, total_sales, total_skus, total_records, runs_touching
FROM overall_daily_summary
JOIN (
    SELECT date, count(DISTINCT sign(load_date - DATE '2023-09-01'))::INT AS runs_touching
    FROM shop_quotes GROUP BY date
) USING (date)
