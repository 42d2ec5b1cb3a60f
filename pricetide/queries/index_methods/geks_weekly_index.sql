-- Törnqvist comparisons of all weeks, averaged over every route from the first week.
-- uses: clean_quotes
WITH weekly AS (
    SELECT category_l1 AS category, date_trunc('week', date)::DATE AS week, sku_id,
           sum(price * sales) AS v, sum(price * sales) / sum(sales) AS p
    FROM clean_quotes
    WHERE category_l1 IS NOT NULL AND sales > 0
    GROUP BY ALL
), shared AS (
    SELECT category, a.week AS from_week, b.week AS to_week, b.p / a.p AS ratio,
           (a.v / sum(a.v) OVER pair + b.v / sum(b.v) OVER pair) / 2 AS weight
    FROM weekly AS a JOIN weekly AS b USING (category, sku_id)
    WINDOW pair AS (PARTITION BY category, a.week, b.week)
), tornqvist AS (
    SELECT category, from_week, to_week, exp(sum(weight * ln(ratio))) AS t FROM shared GROUP BY ALL
), first_legs AS (
    SELECT category, to_week AS from_week, t AS first_t
    FROM tornqvist
    QUALIFY tornqvist.from_week = min(tornqvist.from_week) OVER (PARTITION BY category)
)
SELECT category, to_week AS week, count(first_t) AS link_weeks,
       100 * exp(avg(ln(first_t * t))) AS index
FROM tornqvist LEFT JOIN first_legs USING (category, from_week)
GROUP BY ALL
