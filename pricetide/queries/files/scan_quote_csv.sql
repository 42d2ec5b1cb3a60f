-- Typed columns for the records that can be loaded, and a reason for the others.
-- uses: quote_records
WITH judged AS (
    SELECT *,
           CASE WHEN malformed THEN 'malformed'
                WHEN date IS NULL THEN 'date'
                WHEN price IS NULL AND price_text <> '' THEN 'price'
                WHEN sales IS NULL AND sales_text <> '' THEN 'sales' END AS reject_reason
    FROM quote_records
    WHERE is_record
)
SELECT line_seq, file_name, accepted.* EXCLUDE (line_seq), reject_reason
FROM judged
LEFT JOIN (
    SELECT line_seq, date, texts[1] AS sku_id, texts[2] AS product_name, texts[3] AS category_l1,
           texts[4] AS category_l2, texts[5] AS brand, price, sales
    FROM (
        SELECT *, [
            if(list_contains(names, name), nullif(fields[list_position(names, name)], ''), '')
            FOR name IN ['sku_id', 'product_name', 'category_l1', 'category_l2', 'brand']
        ] AS texts
        FROM judged
        WHERE reject_reason IS NULL
    )
) AS accepted USING (line_seq)
