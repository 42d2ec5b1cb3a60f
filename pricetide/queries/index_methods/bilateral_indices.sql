-- Four comparisons of each day with the base date.
-- uses: category_sku_days
WITH matched AS (
    SELECT *, (p * q / sum(p * q) OVER day + p0 * q0 / sum(p0 * q0) OVER day) / 2 AS w
    FROM category_sku_days
    JOIN (
        SELECT category, sku_id, p AS p0, q AS q0
        FROM category_sku_days WHERE date = DATE '2023-06-01'
    ) USING (category, sku_id)
    WHERE q > 0 AND q0 > 0
    WINDOW day AS (PARTITION BY date, category)
)
SELECT date, category, count(*) AS matched_skus,
       100 * sum(p * q0) / sum(p0 * q0) AS laspeyres,
       100 * sum(p * q) / sum(p0 * q) AS paasche,
       sqrt(laspeyres * paasche) AS fisher,
       100 * exp(sum(w * ln(p / p0))) AS tornqvist
FROM matched
GROUP BY date, category
