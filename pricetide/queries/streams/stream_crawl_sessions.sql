-- Each shop's quotes, split wherever more than thirty minutes pass between two.
WITH moments AS (
    SELECT platform, shop_id, collect_time, count(*) AS quotes,
           lag(collect_time) OVER (PARTITION BY platform, shop_id ORDER BY collect_time) AS previous
    FROM shop_quotes
    WHERE platform IS NOT NULL AND shop_id IS NOT NULL AND collect_time IS NOT NULL
    GROUP BY platform, shop_id, collect_time
)
SELECT platform, shop_id, min(collect_time) AS session_start, max(collect_time) AS session_end,
       sum(quotes)::BIGINT AS quote_count
FROM (
    SELECT *, count(*) FILTER (collect_time > previous + INTERVAL 30 MINUTES)
                  OVER (PARTITION BY platform, shop_id ORDER BY collect_time) AS pauses
    FROM moments
)
GROUP BY platform, shop_id, pauses
