-- Each quote against the other shops' quotes for its SKU and day, averaged per shop.
-- uses: clean_quotes
SELECT platform, shop_id, count(*) AS compared_quotes,
       100 * exp(avg(ln(price) - rival_log_price)) AS price_level,
       count(*) FILTER (price <= rival_low) / count(*) AS cheapest_share
FROM (
    SELECT *, avg(ln(price)) OVER rivals AS rival_log_price, min(price) OVER rivals AS rival_low
    FROM clean_quotes
    WHERE platform IS NOT NULL AND shop_id IS NOT NULL
    WINDOW rivals AS (
        PARTITION BY date, sku_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
WHERE rival_low IS NOT NULL
GROUP BY platform, shop_id
