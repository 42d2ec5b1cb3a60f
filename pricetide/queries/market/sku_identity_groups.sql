-- Every SKU with all the SKUs that shared product codes lead to.
WITH RECURSIVE codes AS (
    SELECT DISTINCT sku_id, nullif(product_id, '') AS product_id
    FROM shop_quotes WHERE sku_id IS NOT NULL
), reached (sku_id, other) AS (
    SELECT sku_id, sku_id FROM codes
    UNION
    SELECT reached.sku_id, theirs.sku_id
    FROM reached
    JOIN codes AS ours ON ours.sku_id = reached.other
    JOIN codes AS theirs ON theirs.product_id = ours.product_id
)
SELECT sku_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reached
GROUP BY sku_id
