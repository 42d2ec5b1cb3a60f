-- Each listing's newest valid quote.
-- uses: valid_quotes
SELECT sku_id, platform, shop_id, date, collect_time, price, ingest_seq,
       count(*) OVER listing AS quote_count
FROM valid_quotes
WHERE platform IS NOT NULL AND shop_id IS NOT NULL
WINDOW listing AS (PARTITION BY sku_id, platform, shop_id)
QUALIFY row_number() OVER (
    listing ORDER BY date DESC, collect_time DESC NULLS LAST, ingest_seq DESC
) = 1
