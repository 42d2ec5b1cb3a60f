-- The overall index from on-time quotes alone.
-- uses: on_time_quotes
WITH shop_quotes AS (SELECT * FROM on_time_quotes)
SELECT * FROM (${overall_price_index})
