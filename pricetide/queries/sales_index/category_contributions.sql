-- Each category's share of the day's sales, times its distance from 100.
-- uses: category_price_index, category_daily_summary
SELECT *, sales_share * (index - 100) + 0 AS points
FROM (
    SELECT date, category, index,
           total_sales / nullif(sum(total_sales) OVER (PARTITION BY date), 0) AS sales_share
    FROM category_price_index JOIN category_daily_summary USING (date, category)
)
