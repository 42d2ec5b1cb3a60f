-- Category indices over their weekday's mean ratio to a centred seven-day trend.
-- uses: category_price_index
WITH trends AS (
    SELECT category, date, index,
           if(count(*) OVER around = 7, avg(index) OVER around, NULL) AS trend
    FROM category_price_index
    WHERE index > 0
    WINDOW around AS (
        PARTITION BY category ORDER BY date
        RANGE BETWEEN INTERVAL 3 DAYS PRECEDING AND INTERVAL 3 DAYS FOLLOWING
    )
)
SELECT *, index / weekday_factor AS adjusted_index
FROM (
    SELECT *, coalesce(avg(index / trend) OVER (PARTITION BY category, isodow(date)), 1)
                  AS weekday_factor
    FROM trends
)
