-- Mean price over base price, and the change from the SKU's previous row.
-- uses: join_base_price
SELECT *, coalesce(round_even((index / nullif(prev, 0) - 1) * 100 * 100, 0) / 100, 0) + 0
              AS change_pct
FROM (
    SELECT *, lag(index) OVER (
        PARTITION BY sku_id ORDER BY date, product_name, category_l1, category_l2, brand, base_price
    ) AS prev
    FROM (
        SELECT *, round_even(avg_price / nullif(base_price, 0) * 100 * 100, 0) / 100 AS index
        FROM join_base_price
    )
)
