-- Quotes per hour of collection and platform.
-- uses: valid_quotes
SELECT date_trunc('hour', collect_time) AS hour_start, platform, count(*) AS quote_count,
       count(*) - count(units) AS invalid_count,
       count(*) FILTER (load_date > collect_time::DATE) AS late_count,
       coalesce(sum(units), 0)::BIGINT AS valid_sales
FROM shop_quotes LEFT JOIN (SELECT ingest_seq, sales AS units FROM valid_quotes) USING (ingest_seq)
WHERE collect_time IS NOT NULL
GROUP BY ALL
