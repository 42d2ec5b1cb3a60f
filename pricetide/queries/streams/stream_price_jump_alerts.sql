-- Valid quotes at twice or half their listing's previous price, or beyond.
-- uses: valid_quotes
SELECT *, if(price > previous_price, 'up', 'down') AS direction
FROM (
    SELECT ingest_seq, date, sku_id, platform, shop_id, price,
           lag(price) OVER (PARTITION BY sku_id, platform, shop_id ORDER BY ingest_seq)
               AS previous_price
    FROM valid_quotes
    WHERE platform IS NOT NULL AND shop_id IS NOT NULL
)
WHERE price >= 2 * previous_price OR price <= previous_price / 2
