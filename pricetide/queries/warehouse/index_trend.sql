-- The market series.
-- uses: overall_price_index
SELECT date, index AS index_value, change_pct FROM overall_price_index
