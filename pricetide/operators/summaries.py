"""Daily summaries per SKU, per category and for the whole market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pricetide.functions.numeric import round_price, rounded_mean
from pricetide.operators.relational import union_all
from pricetide.schemas import SKU_DAY_KEY, SKU_SUMMARY_KEY


def sku_daily(clean: DataFrame | Sequence[DataFrame]) -> DataFrame:
    """Prices, sales, shops and quotes per day, SKU and label.

    Quotes with an incomplete label are left out, and a SKU quoted under two labels has two rows.
    Parts that share no SKU-day, as from ``clean_parts``, are each summarised where they lie.
    """
    if not isinstance(clean, DataFrame):
        return union_all(sku_daily(part) for part in clean)
    return (
        clean.dropna(subset=SKU_SUMMARY_KEY)
        .groupBy(*SKU_SUMMARY_KEY)
        .agg(
            rounded_mean("price").alias("avg_price"),
            expr("sum(sales) AS total_sales"),
            expr("count(DISTINCT shop_id) AS shop_count"),
            expr("count(*) AS record_count"),
            round_price("min(price)").alias("min_price"),
            round_price("max(price)").alias("max_price"),
        )
    )


def category_daily(sku_days: DataFrame) -> DataFrame:
    """Roll ``sku_daily`` up to categories. The price is the mean of SKU means, not of quotes."""
    by_category = sku_days.withColumnRenamed("category_l1", "category")
    return _roll_up(by_category, "date", "category")


def overall_daily(sku_days: DataFrame) -> DataFrame:
    """Roll ``sku_daily`` up to the market. A SKU listed in two categories counts once."""
    totals = _roll_up(sku_days, "date")
    return totals.withColumnsRenamed(
        {"sku_count": "total_skus", "record_count": "total_records"}
    )


def basic_sku_daily(rows: DataFrame) -> DataFrame:
    """The warehouse's SKU summary: unrounded, and with null labels as values of their own."""
    return rows.groupBy(*SKU_SUMMARY_KEY).agg(
        expr("avg(price) AS avg_price"),
        expr("sum(sales) AS total_sales"),
        expr("count(*) AS record_count"),
    )


def daily_price_and_units(clean: DataFrame, *keys: str) -> DataFrame:
    """The unrounded mean ``price`` and the ``units`` sold per day, SKU and any further keys."""
    return clean.groupBy(*SKU_DAY_KEY, *keys).agg(
        expr("avg(price) AS price"), expr("sum(sales) AS units")
    )


def filter_categorised(quotes: DataFrame) -> DataFrame:
    """The quotes that have a top-level category, with that column named ``category``."""
    return quotes.filter("category_l1 IS NOT NULL").withColumnRenamed(
        "category_l1", "category"
    )


def _roll_up(sku_days: DataFrame, *keys: str) -> DataFrame:
    """A distinct count shuffles a row per SKU. Parted from it, the figures are summed before."""
    figures = ["avg_price", "total_sales", "record_count", "min_price", "max_price"]
    halves = ["NULL", *figures, "sku_id", *["NULL"] * len(figures)]
    parted = sku_days.selectExpr(*keys, f"stack(2, {', '.join(halves)})")
    return (
        parted.toDF(*keys, "sku_id", *figures)
        .groupBy(*keys)
        .agg(
            rounded_mean("avg_price", places=2).alias("avg_price"),
            expr("sum(total_sales) AS total_sales"),
            expr("count(DISTINCT sku_id) AS sku_count"),
            expr("sum(record_count) AS record_count"),
            expr("min(min_price) AS min_price"),
            expr("max(max_price) AS max_price"),
        )
    )
