-- The fixed-weight series before rounding.
-- uses: unrounded_cpi
SELECT * FROM unrounded_cpi
