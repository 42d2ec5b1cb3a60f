-- Runs of observations at one price.
-- uses: price_observations
SELECT product_id, min(date) AS start_date, max(date) AS end_date, price, count(*) AS observed_days,
       first(previous ORDER BY date) AS previous_price,
       spell = max(spell) OVER (PARTITION BY product_id) AS is_last
FROM (
    SELECT *, count(*) FILTER (price <> previous) OVER (PARTITION BY product_id ORDER BY date)
                  AS spell
    FROM price_observations
)
GROUP BY product_id, spell, price
