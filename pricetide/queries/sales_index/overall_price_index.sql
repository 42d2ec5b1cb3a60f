-- Category indices weighted by units sold.
-- uses: category_price_index, category_daily_summary
SELECT *, coalesce(round_even((index / nullif(prev, 0) - 1) * 100 * 100, 0) / 100, 0) + 0
              AS change_pct
FROM (
    SELECT *, lag(index) OVER (ORDER BY date) AS prev
    FROM (
        SELECT date,
               coalesce(round_even(
                   sum(round(index * 100)::HUGEINT * total_sales) / nullif(sum(total_sales), 0), 0
               ) / 100, 0) AS index
        FROM category_price_index JOIN category_daily_summary USING (date, category)
        GROUP BY date
    )
)
