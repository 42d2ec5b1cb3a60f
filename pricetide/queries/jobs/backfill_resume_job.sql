-- Each day's rows per layer, and the attempt that finishes it.
-- uses: sku_daily_summary
SELECT date, raw_rows, coalesce(kept, 0) AS clean_rows, raw_rows - clean_rows AS removed_rows,
       coalesce(summarised, 0) AS sku_rows, if(date <= DATE '2023-07-15', 1, 2) AS attempt
FROM (SELECT date, count(*) AS raw_rows FROM shop_quotes GROUP BY date)
LEFT JOIN (SELECT date, count(*) AS kept FROM clean_quotes GROUP BY date) USING (date)
LEFT JOIN (SELECT date, count(*) AS summarised FROM sku_daily_summary GROUP BY date) USING (date)
WHERE date BETWEEN DATE '2023-06-01' AND DATE '2026-05-31'
