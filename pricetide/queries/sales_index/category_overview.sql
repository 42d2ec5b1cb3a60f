-- The first ten rows of the category summary.
-- uses: category_daily_summary
SELECT date, category, avg_price, total_sales
FROM category_daily_summary ORDER BY date, category LIMIT 10
