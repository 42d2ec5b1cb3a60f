-- Category indices with their category's sales.
-- uses: category_price_index, category_daily_summary
SELECT date, category, index, total_sales
FROM category_price_index LEFT JOIN category_daily_summary USING (date, category)
