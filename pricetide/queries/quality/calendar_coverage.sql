-- Every day of the index period with its quotes and SKUs.
SELECT date, strftime(date, '%Y-%m-%d') AS label, (date - DATE '2023-06-01')::INT AS day_number,
       dayname(date) IN ('Saturday', 'Sunday') AS is_weekend,
       dayname(date) IN ('Wednesday', 'Friday') AS is_promo_day,
       count(ingest_seq) AS quote_count, count(DISTINCT sku_id) AS sku_count
FROM (
    SELECT unnest(generate_series(DATE '2023-06-01', DATE '2026-05-31', INTERVAL 1 DAY))::DATE
               AS date
)
LEFT JOIN shop_quotes USING (date)
GROUP BY date
