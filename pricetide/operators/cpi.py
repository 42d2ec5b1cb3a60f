"""The fixed-weight consumer price index (CPI) and its variants.

Prices aren't cleaned. Duplicate rows are all counted, rows without a usable price keep their
weight, and products or categories missing on a day are excluded from that day's weights.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    date_sub,
    explode,
    expr,
    lead,
    least,
    try_divide,
)

from pricetide.functions.dates import month_start, price_file_date, price_file_name
from pricetide.functions.numeric import finite, divide_by_weight, round2, weighted_mean
from pricetide.operators.relational import with_pushdown_barrier
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize
from pricetide.settings import BASKET_RULES

CARRY_FORWARD_DAYS = 30

# Output columns of ``category_totals``. The sums are additive across batches of prices.
TOTALS_KEY = ("date", "category_id", "category_weight")
TOTALS = ("weighted_relatives", "weight", "weight_magnitude", "price_count")


def add_date_from_file_name(prices: DataFrame) -> DataFrame:
    """Parse ``date`` from ``file_name``, dropping rows where it can't be parsed."""
    file_date = with_pushdown_barrier(price_file_date("file_name"))
    return prices.withColumn("date", file_date).filter("date IS NOT NULL")


def join_prices_to_basket(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Join prices to the basket and add ``relative``, the price as a percentage of base price."""
    return (
        join_lookup(prices, basket, ["product_id"])
        .withColumn("price", finite("price"))
        .withColumn("relative", expr("try_divide(price, base_price) * 100"))
    )


def price_relatives(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Return the ``join_prices_to_basket`` rows from dated files, with their ``date``."""
    return add_date_from_file_name(join_prices_to_basket(prices, basket))


def category_totals(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Aggregate the sums needed to compute daily category indices.

    Each day has exactly one file name, so dates are parsed after aggregating by file name.
    """
    totals_by_file = _sum_relatives(join_prices_to_basket(prices, basket), "file_name")
    return add_date_from_file_name(totals_by_file).select(*TOTALS_KEY, *TOTALS)


def merge_category_totals(totals: DataFrame, *extra_sum_cols: str) -> DataFrame:
    """Combine ``category_totals`` rows that belong to the same day and category."""
    sums = (expr(f"sum({name}) AS {name}") for name in (*TOTALS, *extra_sum_cols))
    return totals.groupBy(*TOTALS_KEY).agg(*sums)


def index_from_totals(totals: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute category indices from ``category_totals`` rows."""
    index = divide_by_weight("weighted_relatives", "weight", "weight_magnitude").alias(
        "index"
    )
    return totals.select(
        "date",
        "category_id",
        index,
        "category_weight",
        "price_count",
        *passthrough_cols,
    )


def category_index(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Compute the daily weighted mean price relative per leaf; null if the weights sum to 0."""
    return index_from_totals(category_totals(prices, basket))


def overall_index(category_indices: DataFrame) -> DataFrame:
    """Aggregate ``category_index`` to an unrounded daily index with price and category counts."""
    return category_indices.groupBy("date").agg(
        weighted_mean("index", "category_weight").alias("index"),
        expr("sum(price_count) AS price_count"),
        expr("count(*) AS category_count"),
    )


def index_series(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Return ``date`` and the unrounded ``index`` for the given prices and basket."""
    return overall_index(category_index(prices, basket)).select("date", "index")


def rounded_index_series(prices: DataFrame, basket: DataFrame) -> DataFrame:
    """Return ``index_series`` rounded to 2 decimal places for publication."""
    return index_series(prices, basket).withColumn("index", round2("index"))


def contributions(category_indices: DataFrame) -> DataFrame:
    """Decompose the daily index's deviation from 100 into points per leaf category.

    A leaf with a null index keeps its weight in the overall index, so it counts as 0 here too.
    """
    date_window = Window.partitionBy("date")
    totals = {
        "weight": F.sum("category_weight").over(date_window),
        "weight_magnitude": F.sum(F.abs("category_weight")).over(date_window),
    }
    points_sql = "weight_share * (coalesce(index, 0) - 100) + 0D AS points"
    return (
        category_indices.withColumns(totals)
        .withColumn(
            "weight_share",
            divide_by_weight("category_weight", "weight", "weight_magnitude"),
        )
        .selectExpr("date", "category_id", "index", "weight_share", points_sql)
    )


def hierarchy_index(leaf_indices: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Roll ``category_index`` rows up to every ancestor, using the leaf category weights."""
    return (
        leaf_indices.join(ancestors, "category_id")
        .groupBy("date", expr("ancestor_id AS category_id"))
        .agg(
            expr("count(*) AS leaf_count"),
            weighted_mean("index", "category_weight").alias("index"),
        )
    )


def monthly_inflation(category_indices: DataFrame) -> DataFrame:
    """Compare monthly mean category indices month on month and year on year (100 = no change)."""
    month_window = Window.partitionBy("category_id").orderBy(
        expr("year(month) * 12 + month(month)")
    )
    comparisons = {
        name: try_divide(
            expr("100 * mean_index"),
            F.max("mean_index").over(
                month_window.rangeBetween(-lag_months, -lag_months)
            ),
        )
        for name, lag_months in (("month_on_month", 1), ("year_on_year", 12))
    }
    return (
        category_indices.filter("index IS NOT NULL")
        .groupBy("category_id", month_start("date").alias("month"))
        .agg(expr("count(*) AS day_count"), expr("avg(index) AS mean_index"))
        .withColumns(comparisons)
    )


def basket_coverage(relatives: DataFrame, basket: DataFrame) -> DataFrame:
    """Compute each category's price coverage by count and weight, for every day with prices."""
    priced_totals = materialize(
        relatives.groupBy("date", "category_id", "product_id", "product_weight")
        .agg(expr("count(relative) > 0 AS is_priced"))
        .groupBy("date", "category_id")
        .agg(
            expr("count_if(is_priced) AS priced_count"),
            expr("sum(product_weight) FILTER (WHERE is_priced) AS priced_weight"),
        )
    )
    basket_totals = basket.groupBy("category_id").agg(
        expr("count(*) AS product_count"),
        expr("sum(product_weight) AS weight"),
        expr("sum(abs(product_weight)) AS weight_magnitude"),
    )
    price_dates = priced_totals.agg(collect_set("date")).scalar()
    return (
        basket_totals.withColumn("days", price_dates)
        .withColumn("date", explode("days"))
        .join(priced_totals, ["date", "category_id"], "left")
        .select(
            "date",
            "category_id",
            "product_count",
            expr("coalesce(priced_count, 0) AS priced_count"),
            divide_by_weight("priced_weight", "weight", "weight_magnitude").alias(
                "weight_share"
            ),
        )
    )


def carry_forward_index(
    basket_prices: DataFrame,
    base_date: date = BASKET_RULES.base_date,
    max_age_days: int = CARRY_FORWARD_DAYS,
) -> DataFrame:
    """Compute a forward-filled daily index of ``join_prices_to_basket`` rows from the base date.

    Each price is carried forward until the product's next price, for at most ``max_age_days``.
    Prices with the same validity interval are aggregated before it is exploded into days.
    """
    max_date = (
        add_date_from_file_name(basket_prices.select("file_name").distinct())
        .agg(F.max("date"))
        .scalar()
    )
    next_price_date = lead("date").over(
        Window.partitionBy("product_id").orderBy("date")
    )
    price_intervals = (
        add_date_from_file_name(basket_prices.filter("base_price > 0 AND price > 0"))
        .filter(col("date") >= base_date)
        .groupBy("product_id", "product_weight", *TOTALS_KEY)
        .agg(expr("max_by(relative, row_seq) AS relative"))
        .withColumn(
            "until", least(date_sub(next_price_date, 1), date_add("date", max_age_days))
        )
    )
    filled_totals = (
        _sum_relatives(price_intervals, "date", "until")
        .withColumns({"priced_on": col("date"), "until": least("until", max_date)})
        .withColumn("age", expr("explode(sequence(0, datediff(until, priced_on)))"))
        .withColumn("date", date_add("priced_on", "age"))
        .withColumn("observed", expr("if(age = 0, price_count, 0)"))
    )
    category_indices = index_from_totals(
        merge_category_totals(filled_totals, "observed"), "observed"
    )
    return category_indices.groupBy("date").agg(
        weighted_mean("index", "if(index IS NULL, 0, category_weight)").alias("index"),
        expr("sum(observed) AS observed_products"),
        expr("sum(price_count - observed) AS carried_products"),
    )


def relinked_index(
    prices: DataFrame, old_basket: DataFrame, new_basket: DataFrame, link_date: date
) -> DataFrame:
    """Chain-link two baskets' indices. File names sort by date, so each reads only its period."""
    link_file = price_file_name(link_date)
    old_series = index_series(prices.filter(col("file_name") <= link_file), old_basket)
    new_series = index_series(prices.filter(col("file_name") >= link_file), new_basket)
    return chain_series(old_series, new_series, link_date)


def chain_series(
    old_series: DataFrame, new_series: DataFrame, link_date: date
) -> DataFrame:
    """Return ``old_series`` through the link date, then ``new_series`` rescaled to match on it."""
    link_date_sql = f"DATE '{link_date}'"
    combined = (
        old_series.filter(f"date <= {link_date_sql}")
        .selectExpr("date", "'old' AS basket", "index")
        .unionByName(
            new_series.filter(f"date >= {link_date_sql}").selectExpr(
                "date", "'new' AS basket", "index"
            )
        )
    )
    return (
        combined.selectExpr(
            "*",
            f"max(if(basket = 'old' AND date = {link_date_sql}, index, NULL)) OVER () AS old_link",
            f"max(if(basket = 'new' AND date = {link_date_sql}, index, NULL)) OVER () AS new_link",
        )
        .filter(f"basket = 'old' OR date > {link_date_sql}")
        .selectExpr(
            "date",
            "basket",
            "if(basket = 'old', index, try_divide(old_link * index, new_link)) AS index",
        )
    )


def _sum_relatives(relatives: DataFrame, *keys: str) -> DataFrame:
    return relatives.groupBy(*keys, "category_id", "category_weight").agg(
        expr("sum(relative * product_weight) AS weighted_relatives"),
        expr("sum(product_weight) AS weight"),
        expr("sum(abs(product_weight)) AS weight_magnitude"),
        expr("count(*) AS price_count"),
    )
