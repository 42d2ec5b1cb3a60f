-- Both lists of movers.
-- uses: top_gainers, top_losers
SELECT * FROM top_gainers UNION ALL SELECT * FROM top_losers
