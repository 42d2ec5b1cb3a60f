-- The overall index from the restated quotes.
-- uses: restated_quotes
WITH shop_quotes AS (SELECT * FROM restated_quotes)
SELECT * FROM (${overall_price_index})
