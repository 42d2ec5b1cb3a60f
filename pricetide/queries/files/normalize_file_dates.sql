-- The distinct date texts of well-formed records.
-- uses: quote_records
SELECT date_text, date::VARCHAR AS normalized,
       CASE WHEN date IS NULL THEN 'invalid'
            WHEN date NOT BETWEEN DATE '2023-06-01' AND DATE '2026-05-31' THEN 'out_of_range'
            WHEN date::VARCHAR <> date_text THEN 'rewritten'
            ELSE 'ok' END AS status,
       count(*) AS record_count
FROM quote_records
WHERE is_record AND NOT malformed
GROUP BY date_text, date
