-- Statistics of each SKU's daily prices over the last 7 and 28 calendar days.
-- uses: clean_quotes
WITH daily AS (SELECT sku_id, date, avg(price) AS price FROM clean_quotes GROUP BY ALL)
SELECT sku_id, today.date, any_value(today.price) AS price,
       avg(past.price) FILTER (today.date - past.date < 7) AS mean_7d,
       avg(past.price) AS mean_28d, min(past.price) AS low_28d, max(past.price) AS high_28d,
       count(*) AS days_28d,
       max(today.price / past.price) FILTER (today.date - past.date = 7) AS week_ratio
FROM daily AS today JOIN daily AS past USING (sku_id)
WHERE today.date - past.date BETWEEN 0 AND 27
GROUP BY sku_id, today.date
