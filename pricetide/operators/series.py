"""Operations on published index series: summaries, rebasing and weekday adjustment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    unix_date,
    weekday,
    when,
)

from pricetide.settings import Period

SERIES_KEY = ("index_type", "dimension_value")


def overall_trend(indices: DataFrame) -> DataFrame:
    """Return the overall series from a long-format index table, ordered by date."""
    overall = indices.filter("index_type = 'overall'")
    return overall.select("date", "index_value", "change_pct").orderBy("date")


def summarise_series(indices: DataFrame) -> DataFrame:
    """Return the day count, date range and value range of each series in a long-format table."""
    return indices.groupBy(*SERIES_KEY).agg(
        expr("count(DISTINCT date) AS day_count"),
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("min(index_value) AS min_index"),
        expr("max(index_value) AS max_index"),
    )


def rebase(indices: DataFrame, period: Period) -> DataFrame:
    """Scale each series of a long-format index table so that it averages 100 over ``period``."""
    period_mean = avg(when(period.covers(), col("index_value")))
    return (
        indices.filter("index_value IS NOT NULL")
        .groupBy(*SERIES_KEY, "date")
        .agg(expr("avg(index_value) AS index_value"))
        .withColumn(
            "reference_value", period_mean.over(Window.partitionBy(*SERIES_KEY))
        )
        .withColumn(
            "rebased_value", expr("try_divide(100 * index_value, reference_value)")
        )
    )


def adjust_for_weekdays(category_index: DataFrame) -> DataFrame:
    """Remove each category's weekly seasonality, relative to a centred 7-day moving average."""
    centred_window = (
        Window.partitionBy("category").orderBy(unix_date("date")).rangeBetween(-3, 3)
    )
    weekday_window = Window.partitionBy("category", weekday("date"))
    trend = when(
        count("*").over(centred_window) == 7, avg("index").over(centred_window)
    )
    weekday_factor = coalesce(expr("avg(index / trend)").over(weekday_window), lit(1.0))
    return (
        category_index.filter("index > 0")
        .select("category", "date", "index", trend.alias("trend"))
        .withColumn("weekday_factor", weekday_factor)
        .withColumn("adjusted_index", expr("index / weekday_factor"))
    )
