-- Least squares on log price and promotion, after subtracting each listing's means.
-- uses: clean_quotes
WITH plausible AS (
    SELECT * FROM clean_quotes
    WINDOW sku AS (PARTITION BY sku_id)
    QUALIFY price BETWEEN median(price) OVER sku / 2 AND median(price) OVER sku * 2
), centred AS (
    SELECT category_l1 AS category, (sku_id, platform, shop_id) AS listing_key,
           ln(price) - avg(ln(price)) OVER listing AS x,
           is_promo - avg(is_promo) OVER listing AS z,
           ln(sales) - avg(ln(sales)) OVER listing AS y
    FROM plausible
    WHERE category_l1 IS NOT NULL AND sales > 0 AND is_promo IN (0, 1)
    WINDOW listing AS (PARTITION BY category_l1, sku_id, platform, shop_id)
), sums AS (
    SELECT category, count(*) AS quote_count, count(DISTINCT listing_key) AS listing_count,
           sum(x * x) AS xx, sum(x * z) AS xz, sum(z * z) AS zz, sum(x * y) AS xy, sum(z * y) AS zy,
           if(xx < 1e-9 OR zz < 1e-9 OR xz * xz / (xx * zz) > 0.999999, NULL, xx * zz - xz * xz)
               AS determinant
    FROM centred
    GROUP BY category
)
SELECT category, quote_count, listing_count,
       (zz * xy - xz * zy) / determinant AS elasticity,
       (xx * zy - xz * xy) / determinant AS promo_effect
FROM sums
