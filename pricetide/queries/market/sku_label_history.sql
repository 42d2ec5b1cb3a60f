-- Runs of days on which a SKU's commonest label stays the same.
-- uses: clean_quotes
WITH daily AS (
    SELECT sku_id, date, [product_name, category_l1, category_l2, brand] AS label
    FROM clean_quotes
    GROUP BY sku_id, date, product_name, category_l1, category_l2, brand
    QUALIFY row_number() OVER (
        PARTITION BY sku_id, date ORDER BY count(*) DESC, min(ingest_seq)
    ) = 1
), starts AS (
    SELECT * FROM daily
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY sku_id ORDER BY date)
)
SELECT sku_id, (row_number() OVER runs)::INT AS version, date AS valid_from,
       lead(date) OVER runs AS valid_to,
       label[1] AS product_name, label[2] AS category_l1, label[3] AS category_l2, label[4] AS brand
FROM starts
WINDOW runs AS (PARTITION BY sku_id ORDER BY date)
