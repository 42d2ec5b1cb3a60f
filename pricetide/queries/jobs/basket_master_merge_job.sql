-- The master after each product's latest usable revision.
-- uses: last_value_per_key
WITH deciding AS (
    SELECT DISTINCT *
    FROM basket_revisions
    WHERE product_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY revision_seq = max(revision_seq) OVER (PARTITION BY product_id)
)
SELECT product_id, category_id, weight, revision_seq,
       if(product_id IN (SELECT product_id FROM last_value_per_key), 'updated', 'inserted')
           AS outcome
FROM deciding
WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL, 'kept' FROM last_value_per_key ANTI JOIN deciding USING (product_id)
