-- Mean prices on the base date.
-- uses: sku_daily_summary
SELECT sku_id, avg_price AS base_price FROM sku_daily_summary WHERE date = DATE '2023-06-01'
