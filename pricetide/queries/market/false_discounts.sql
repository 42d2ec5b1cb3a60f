-- Promoted quotes at or above the listing's lowest regular price of the last thirty days.
-- uses: clean_quotes
SELECT promoted.ingest_seq, promoted.date, sku_id, platform, shop_id, promoted.price,
       min(regular.price) AS regular_low, count(*) AS regular_days
FROM clean_quotes AS promoted JOIN clean_quotes AS regular USING (sku_id, platform, shop_id)
WHERE promoted.is_promo = 1 AND regular.is_promo = 0
  AND promoted.date - regular.date BETWEEN 1 AND 30
GROUP BY promoted.ingest_seq, promoted.date, sku_id, platform, shop_id, promoted.price
HAVING promoted.price >= min(regular.price)
