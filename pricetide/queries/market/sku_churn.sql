-- Each week's set of SKUs against the sets of earlier weeks and of the base date.
-- uses: clean_quotes
WITH active AS (
    SELECT category_l1 AS category, sku_id, date_trunc('week', date)::DATE AS week,
           bool_or(date = DATE '2023-06-01') AS on_base_date
    FROM clean_quotes WHERE category_l1 IS NOT NULL GROUP BY ALL
), histories AS (
    SELECT category, week, list(week) OVER sku AS weeks, bool_or(on_base_date) OVER sku AS in_base
    FROM active
    WINDOW sku AS (PARTITION BY category, sku_id)
), lost AS (
    SELECT category, week + 7 AS week, count(*) AS lost_skus
    FROM histories WHERE NOT list_contains(weeks, histories.week + 7) GROUP BY ALL
)
SELECT category, week, count(*) AS active_skus,
       count(*) FILTER (week = list_min(weeks)) AS new_skus,
       count(*) FILTER (week > list_min(weeks) AND NOT list_contains(weeks, week - 7))
           AS returning_skus,
       coalesce(max(lost_skus), 0) AS lost_skus,
       count(*) FILTER (in_base) AS base_skus
FROM histories LEFT JOIN lost USING (category, week)
GROUP BY category, week
