-- The rows in each published dataset.
-- uses: daily_report, top_movers
WITH raw AS (SELECT * FROM shop_quotes WHERE date BETWEEN DATE '2023-06-01' AND DATE '2026-05-31')
SELECT 'ods/product_price_raw' AS dataset, count(*) AS row_count FROM raw
UNION ALL SELECT 'dwd/product_price_clean', count(*) FROM clean_quotes
UNION ALL SELECT 'dws/sku_daily_summary', count(*) FROM sku_daily_summary
UNION ALL SELECT 'dws/category_daily_summary', count(*) FROM category_daily_summary
UNION ALL SELECT 'dws/overall_daily_summary', count(*) FROM overall_daily_summary
UNION ALL SELECT 'ads/overall_index', count(*) FROM overall_price_index
UNION ALL SELECT 'ads/category_index', count(*) FROM category_price_index
UNION ALL SELECT 'ads/sku_index', count(*) FROM sku_price_index
UNION ALL SELECT 'ads/top_movers', count(*) FROM top_movers
UNION ALL SELECT 'ads/daily_report', count(*) FROM daily_report
UNION ALL SELECT 'removed by cleaning', count(*) FROM raw ANTI JOIN clean_quotes USING (ingest_seq)
