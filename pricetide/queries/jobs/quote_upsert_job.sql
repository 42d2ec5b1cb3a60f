-- Per quote key, the row of the latest cleaned delivery that has it, or else the clean quote.
-- uses: clean_quotes
WITH unspiked AS (
    SELECT *
    FROM quote_redeliveries
    WHERE date BETWEEN DATE '2023-06-01' AND DATE '2026-05-31' AND sku_id IS NOT NULL
      AND isfinite(price) AND price > 0 AND sales >= 0 AND product_name <> ''
    QUALIFY price <= 10 * median(price) OVER (PARTITION BY load_date, date, sku_id)
), candidates AS (
    SELECT *, false AS delivered FROM shop_quotes SEMI JOIN clean_quotes USING (ingest_seq)
    UNION ALL
    SELECT *, true FROM unspiked
)
SELECT date, sku_id, platform, shop_id, product_name, price, sales, load_date,
       CASE WHEN NOT delivered THEN 'kept'
            WHEN bool_and(delivered) OVER quote THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM candidates
WINDOW quote AS (PARTITION BY date, sku_id, platform, shop_id)
QUALIFY row_number() OVER (quote ORDER BY delivered DESC, load_date DESC, ingest_seq) = 1
