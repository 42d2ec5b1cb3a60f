-- Rises and falls between successive observations of basket products.
-- uses: price_observations, cpi_basket
SELECT category_id, date_trunc('month', date)::DATE AS month, count(*) AS comparisons,
       count(*) FILTER (price > previous) AS rises, count(*) FILTER (price < previous) AS falls,
       (rises + falls) / comparisons AS change_share,
       avg(abs(ln(price / previous))) FILTER (price <> previous) AS mean_change_size
FROM price_observations JOIN cpi_basket USING (product_id)
WHERE previous IS NOT NULL
GROUP BY 1, 2
