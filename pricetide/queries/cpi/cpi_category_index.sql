-- Weighted mean relatives. Rows without one keep their weight.
-- uses: cpi_price_relatives
SELECT date, category_id,
       coalesce(sum(relative * product_weight), 0) / nullif(sum(product_weight), 0) AS index,
       category_weight, count(*) AS price_count
FROM cpi_price_relatives
JOIN (SELECT DISTINCT category_id, category_weight FROM cpi_basket) USING (category_id)
GROUP BY ALL
