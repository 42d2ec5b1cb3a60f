-- Each day's ten categories with the highest change.
-- uses: category_price_index
SELECT date, row_number() OVER (PARTITION BY date ORDER BY change_pct DESC, category)::INT AS place,
       category AS dimension_value, index AS index_value, change_pct
FROM category_price_index
QUALIFY place <= 10
