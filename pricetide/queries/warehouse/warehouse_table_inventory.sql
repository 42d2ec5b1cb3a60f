-- The size and date span of the six loaded tables.
-- uses: warehouse_import_job, overall_daily_summary, index_long_table
SELECT table_name, coalesce(len(dates), 0) AS row_count,
       coalesce(len(list_distinct([last_day(day) FOR day IN dates])), 0) AS month_count,
       list_min(dates) AS first_date, list_max(dates) AS last_date
FROM (
    SELECT 'ods_raw_prices' AS table_name, list(date) AS dates FROM load_raw_table
    UNION ALL SELECT 'dwd_clean_prices', list(date) FROM clean_quotes_sql
    UNION ALL SELECT 'dws_sku_daily_summary', list(date) FROM warehouse_import_job
    UNION ALL SELECT 'dws_category_daily_summary', list(date) FROM category_daily_summary
    UNION ALL SELECT 'dws_overall_daily_summary', list(date) FROM overall_daily_summary
    UNION ALL SELECT 'ads_price_index_daily', list(date) FROM index_long_table
)
