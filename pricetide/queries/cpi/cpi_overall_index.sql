-- The index as it is published.
-- uses: unrounded_cpi
SELECT date, round_even(index * 100, 0) / 100 AS index FROM unrounded_cpi
