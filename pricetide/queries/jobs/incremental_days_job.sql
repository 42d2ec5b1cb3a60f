-- The category index, which doesn't depend on how the days were split into runs.
-- uses: category_price_index
SELECT * FROM category_price_index
