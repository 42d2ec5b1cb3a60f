-- The leaf products of the master after its revisions.
-- uses: basket_master_merge_job
WITH basket_products AS (SELECT *, 0 AS row_seq FROM basket_master_merge_job)
SELECT * FROM (${leaf_products})
