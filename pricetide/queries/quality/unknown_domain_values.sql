-- Categories and platforms that the configured lists lack.
SELECT field_name, found_value, count(*) AS quote_count, count(DISTINCT sku_id) AS sku_count,
       min(ingest_seq) AS first_ingest_seq
FROM (
    SELECT 'category_l1' AS field_name, category_l1 AS found_value, * FROM shop_quotes
    UNION ALL
    SELECT 'platform', platform, * FROM shop_quotes
) AS found
WHERE found_value IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM known_domains AS known
    WHERE known.field_name = found.field_name AND known_value = found_value
)
GROUP BY ALL
