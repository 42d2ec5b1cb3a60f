-- SKU indices weighted by units sold. SKUs without an index keep their weight.
-- uses: sku_price_index
SELECT *, coalesce(round_even((index / nullif(prev, 0) - 1) * 100 * 100, 0) / 100, 0) + 0
              AS change_pct
FROM (
    SELECT *, lag(index) OVER (PARTITION BY category ORDER BY date) AS prev
    FROM (
        SELECT date, category_l1 AS category,
               coalesce(round_even(
                   sum(round(index * 100)::HUGEINT * total_sales) / nullif(sum(total_sales), 0), 0
               ) / 100, 0) AS index
        FROM sku_price_index
        GROUP BY date, category_l1
    )
)
