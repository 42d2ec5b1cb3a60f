-- The fifty clean quotes that arrived first.
-- uses: clean_quotes
SELECT * FROM clean_quotes ORDER BY ingest_seq LIMIT 50
