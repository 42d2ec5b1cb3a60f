-- The index over each product's latest price of the last thirty days.
-- uses: cpi_price_relatives
WITH observations AS (
    SELECT product_id, date AS observed_on, relative
    FROM cpi_price_relatives
    WHERE base_price > 0 AND price > 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY product_id, date)
), used AS (
    SELECT product_id, observed_on + age::INT AS date, min(age) AS age,
           arg_min(relative, age) AS relative
    FROM (SELECT *, unnest(range(31)) AS age FROM observations)
    GROUP BY 1, 2
), categories AS (
    SELECT date, category_id, category_weight,
           sum(relative * product_weight) / nullif(sum(product_weight), 0) AS index,
           count(*) FILTER (age = 0) AS observed, count(*) FILTER (age > 0) AS carried
    FROM used JOIN cpi_basket USING (product_id)
    WHERE date BETWEEN DATE '2025-05-17' AND (SELECT max(date) FROM cpi_price_relatives)
    GROUP BY ALL
)
SELECT date,
       sum(index * category_weight) / nullif(sum(category_weight) FILTER (index IS NOT NULL), 0)
           AS index,
       sum(observed)::BIGINT AS observed_products, sum(carried)::BIGINT AS carried_products
FROM categories
GROUP BY date
