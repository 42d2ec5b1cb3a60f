-- The running product of each category's day-to-day geometric mean changes.
-- uses: category_sku_days
WITH steps AS (
    SELECT category, date, lag(date) OVER (PARTITION BY category ORDER BY date) AS previous_date
    FROM (SELECT DISTINCT category, date FROM category_sku_days)
), links AS (
    SELECT steps.category, steps.date, count(earlier.p) AS matched_skus,
           coalesce(exp(avg(ln(today.p / earlier.p))), 1) AS link
    FROM steps
    JOIN category_sku_days AS today ON today.category = steps.category AND today.date = steps.date
    LEFT JOIN category_sku_days AS earlier
        ON earlier.category = steps.category AND earlier.date = previous_date
       AND earlier.sku_id = today.sku_id
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY date) AS index FROM links
