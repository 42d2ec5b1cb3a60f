-- Leaf indices averaged under each of their ancestors.
-- uses: cpi_category_index
WITH RECURSIVE parents AS (
    SELECT category_id, parent_id
    FROM basket_categories
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY category_id)
), lineage (leaf_id, ancestor_id) AS (
    SELECT category_id, parent_id FROM parents
    UNION
    SELECT leaf_id, parent_id FROM lineage JOIN parents ON category_id = ancestor_id
)
SELECT date, ancestor_id AS category_id, count(*) AS leaf_count,
       coalesce(sum(index * category_weight), 0) / nullif(sum(category_weight), 0) AS index
FROM cpi_category_index JOIN lineage ON leaf_id = cpi_category_index.category_id
WHERE ancestor_id <> leaf_id AND ancestor_id IN (SELECT category_id FROM parents)
GROUP BY date, ancestor_id
