-- The first ten days of the market summary.
-- uses: overall_daily_summary
SELECT date, avg_price, total_sales, total_skus, total_records
FROM overall_daily_summary ORDER BY date LIMIT 10
