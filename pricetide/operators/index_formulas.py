"""Alternative price indices computed from clean quotes, for comparison with the published index.

All start from one row per SKU and day, so per-SKU windows are bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lag

from pricetide.operators.summaries import filter_categorised, daily_price_and_units
from pricetide.settings import BASE_DATE

DRILLDOWN_DIMENSIONS = ("platform", "category_l2", "brand")


def join_base_period(clean_df: DataFrame, base_date: date, *keys: str) -> DataFrame:
    """Return ``daily_price_and_units`` for SKUs quoted on the base date, with base-date values.

    Adds ``base_price`` and ``base_units``, computed per SKU and ``keys``.
    """
    sku_window = Window.partitionBy("sku_id", *keys)
    base_cols = {
        f"base_{name}": expr(f"max(if(date = DATE '{base_date}', {name}, NULL))").over(
            sku_window
        )
        for name in ("price", "units")
    }
    return (
        daily_price_and_units(clean_df, *keys)
        .withColumns(base_cols)
        .filter("base_price IS NOT NULL")
    )


def drilldown_index(
    clean_df: DataFrame,
    base_date: date = BASE_DATE,
    dimensions: Sequence[str] = DRILLDOWN_DIMENSIONS,
) -> DataFrame:
    """Compute a daily sales-weighted index of matched SKUs for each value of each dimension."""
    # Unlike ``unpivot``, ``stack`` preserves the cleaning step's partitioning for the next groupBy.
    stack_args = ", ".join(f"'{name}', {name}" for name in dimensions)
    stack_sql = (
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, dimension_value)"
    )
    unpivoted = clean_df.selectExpr("date", "sku_id", "price", "sales", stack_sql)
    non_null_df = unpivoted.filter("dimension_value IS NOT NULL")
    return (
        join_base_period(non_null_df, base_date, "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value", "date")
        .agg(
            expr("count(*) AS matched_skus"),
            expr("sum(units) AS total_sales"),
            expr(
                "100 * try_divide(sum(units * (price / base_price)), sum(units)) AS index"
            ),
        )
    )


def bilateral_indices(clean_df: DataFrame, base_date: date = BASE_DATE) -> DataFrame:
    """Compute Laspeyres, Paasche, Fisher and Tornqvist indices per category and day.

    They cover the SKUs sold on both the day and the base date, and differ only in their weights.
    """
    log_change_sql = "ln(price / base_price)"
    current_weighted_sql = f"sum(price * units * {log_change_sql}) / sum(price * units)"
    base_weighted_sql = f"sum(base_price * base_units * {log_change_sql}) / sum(base_price * base_units)"
    return (
        join_base_period(filter_categorised(clean_df), base_date, "category")
        .filter("units > 0 AND base_units > 0")
        .groupBy("date", "category")
        .agg(
            expr("count(*) AS matched_skus"),
            expr(
                "100 * (sum(price * base_units) / sum(base_price * base_units)) AS laspeyres"
            ),
            expr("100 * (sum(price * units) / sum(base_price * units)) AS paasche"),
            expr(
                f"100 * exp(({current_weighted_sql} + {base_weighted_sql}) / 2) AS tornqvist"
            ),
        )
        .withColumn("fisher", expr("sqrt(laspeyres * paasche)"))
        .select(
            "date",
            "category",
            "matched_skus",
            "laspeyres",
            "paasche",
            "fisher",
            "tornqvist",
        )
    )


def chained_index(clean_df: DataFrame) -> DataFrame:
    """Compute a daily chained Jevons (geometric mean) index per category, starting from 100.

    A SKU is matched on a day if it was also quoted on the category's previous observed day, so
    SKUs launched after the base date are included.
    """
    sku_window = Window.partitionBy("category", "sku_id").orderBy("date")
    category_window = Window.partitionBy("category").orderBy("date")
    changes = (
        daily_price_and_units(filter_categorised(clean_df), "category")
        .withColumn("since", lag("date").over(sku_window))
        .withColumn("previous_price", lag("price").over(sku_window))
        .groupBy("category", "date", "since")
        .agg(
            expr("count(*) AS skus"),
            expr("avg(ln(price / previous_price)) AS log_change"),
        )
    )
    # Only the latest ``since`` for each day can match the category's previous observed day.
    links = (
        changes.groupBy("category", "date")
        .agg(expr("max(struct(since, skus, log_change)) AS latest"))
        .withColumn("previous_date", lag("date").over(category_window))
        .selectExpr(
            "category",
            "date",
            "if(latest.since = previous_date, latest.skus, 0) AS matched_skus",
            "if(latest.since = previous_date, latest.log_change, 0) AS log_link",
        )
    )
    index = 100 * exp(F.sum("log_link").over(category_window))
    return links.withColumns({"link": exp("log_link"), "index": index}).drop("log_link")
