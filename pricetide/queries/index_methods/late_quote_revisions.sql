-- The index from on-time quotes against the index from all.
-- uses: on_time_index, overall_price_index
SELECT date, first_index, final_index,
       (final_index::DECIMAL(30, 2) - first_index::DECIMAL(30, 2))::DOUBLE AS revision,
       coalesce(late_rows, 0) AS late_rows, coalesce(delay, 0)::INT AS max_delay_days
FROM (SELECT date, index AS first_index FROM on_time_index)
FULL JOIN (SELECT date, index AS final_index FROM overall_price_index) USING (date)
LEFT JOIN (
    SELECT date, count(*) AS late_rows, max(load_date - date) AS delay
    FROM shop_quotes WHERE load_date > date GROUP BY date
) USING (date)
