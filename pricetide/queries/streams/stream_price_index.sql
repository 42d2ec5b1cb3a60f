-- The market series with each day's size.
-- uses: overall_price_index, overall_daily_summary
SELECT date, index, change_pct, total_sales, total_skus
FROM overall_price_index JOIN overall_daily_summary USING (date)
