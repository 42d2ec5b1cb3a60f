-- The overall index before and after restating.
-- uses: restated_index, overall_price_index
SELECT date, (date IN (SELECT date FROM quote_redeliveries)) IS TRUE AS restated,
       earlier.index AS old_index, later.index AS new_index,
       earlier.change_pct AS old_change_pct, later.change_pct AS new_change_pct
FROM overall_price_index AS earlier FULL JOIN restated_index AS later USING (date)
