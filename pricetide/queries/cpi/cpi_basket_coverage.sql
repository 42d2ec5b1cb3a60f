-- The part of each category's basket that has a relative on each day.
-- uses: cpi_price_relatives
SELECT date, category_id, count(*) AS product_count, count(is_priced) AS priced_count,
       sum(if(is_priced, product_weight, 0)) / nullif(sum(product_weight), 0) AS weight_share
FROM (
    SELECT *, unnest((SELECT list(DISTINCT date) FROM cpi_price_relatives)) AS date FROM cpi_basket
)
LEFT JOIN (
    SELECT DISTINCT date, product_id, true AS is_priced
    FROM cpi_price_relatives WHERE relative IS NOT NULL
) USING (date, product_id)
GROUP BY date, category_id
