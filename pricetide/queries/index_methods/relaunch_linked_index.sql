-- The overall index after SKUs without a base price have taken the mean one of their group.
-- uses: base_prices, category_daily_summary, sku_identity_groups
WITH linked_base AS (
    SELECT * FROM base_prices
    UNION ALL
    SELECT sku_id, base_price
    FROM (FROM sku_identity_groups ANTI JOIN base_prices USING (sku_id))
    JOIN (
        SELECT group_id,
               round_even(sum(round(base_price * 100)::HUGEINT) / count(*), 0) / 100 AS base_price
        FROM base_prices JOIN sku_identity_groups USING (sku_id)
        GROUP BY group_id
    ) USING (group_id)
), skus AS (
    SELECT date, category_l1 AS category, total_sales,
           round_even(avg_price / nullif(base_price, 0) * 100 * 100, 0)::HUGEINT AS hundredths
    FROM sku_daily_summary LEFT JOIN linked_base USING (sku_id)
), categories AS (
    SELECT date, category,
           round_even(sum(hundredths * total_sales) / nullif(sum(total_sales), 0), 0) AS hundredths
    FROM skus
    GROUP BY date, category
), overall AS (
    SELECT date,
           coalesce(round_even(sum(hundredths * total_sales) / nullif(sum(total_sales), 0), 0), 0)
               / 100 AS index
    FROM categories JOIN category_daily_summary USING (date, category)
    GROUP BY date
)
SELECT *, coalesce(round_even((index / nullif(prev, 0) - 1) * 100 * 100, 0) / 100, 0) + 0
              AS change_pct
FROM (SELECT *, lag(index) OVER (ORDER BY date) AS prev FROM overall)
