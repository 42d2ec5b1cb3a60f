-- SKU days paired with every base price of their SKU.
-- uses: base_prices
SELECT * FROM sku_daily_summary LEFT JOIN base_prices USING (sku_id)
