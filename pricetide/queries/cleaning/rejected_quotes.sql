-- The quotes that aren't clean, with the first rule they break.
-- uses: clean_quotes
SELECT ingest_seq, date, sku_id, platform, shop_id,
       CASE WHEN date IS NULL OR date NOT BETWEEN DATE '2023-06-01' AND DATE '2026-05-31'
                THEN 'date'
            WHEN sku_id IS NULL THEN 'sku'
            WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'price'
            WHEN sales IS NULL OR sales < 0 THEN 'sales'
            WHEN product_name IS NULL OR product_name = '' THEN 'name'
            WHEN ingest_seq NOT IN (SELECT ingest_seq FROM filter_price_spikes) THEN 'spike'
            ELSE 'repeat' END AS reason
FROM shop_quotes ANTI JOIN clean_quotes USING (ingest_seq)
