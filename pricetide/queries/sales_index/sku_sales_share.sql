-- Each SKU day's share of its category's sales.
-- uses: sku_daily_summary
SELECT *, total_sales / nullif(sum(total_sales) OVER (PARTITION BY date, category_l1), 0)
              AS sales_share
FROM sku_daily_summary
