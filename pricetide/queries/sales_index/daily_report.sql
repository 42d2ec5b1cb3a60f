-- The market's index and totals per day.
-- uses: overall_price_index, overall_daily_summary
SELECT date::VARCHAR AS date, index AS overallIndex, change_pct AS changePct,
       total_skus AS totalSkus, total_sales AS totalSales, avg_price AS avgPrice
FROM overall_price_index JOIN overall_daily_summary USING (date)
