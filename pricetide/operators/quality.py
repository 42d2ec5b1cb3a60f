"""Data quality checks for quotes and the price index.

The ``check_*`` functions return rows of ``check_name``, ``observed`` and ``passed``. A metric
that can't be computed is null and fails its check.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnull,
    monotonically_increasing_id,
)
from pyspark.sql.types import NumericType

from pricetide.functions import dates
from pricetide.operators import cleaning
from pricetide.runtime.scratch import materialize
from pricetide.schemas import DELIVERED_QUOTES, REQUIRED_QUOTE_COLUMNS
from pricetide.settings import BASE_DATE, INDEX_PERIOD, Period

MIN_SKU_COVERAGE = 0.8
BASE_INDEX_TOLERANCE = 0.01


def conform_quotes(quotes: DataFrame) -> DataFrame:
    """Conform quotes to the ``DELIVERED_QUOTES`` schema before downstream processing.

    Raises ``ValueError`` if a required column is missing, or price or sales isn't numeric. A
    missing ``load_date`` column defaults to the quote date, and a missing ``ingest_seq`` to read
    order; ``is_defaulted_column`` detects both. Other missing optional columns are null.
    """
    missing_columns = [
        name for name in REQUIRED_QUOTE_COLUMNS if name not in quotes.columns
    ]
    if missing_columns:
        raise ValueError(f"quotes lack required columns: {', '.join(missing_columns)}")
    for name in ("price", "sales"):
        data_type = quotes.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise ValueError(f"{name} must be numeric, not {data_type.simpleString()}")
    if "load_date" not in quotes.columns:
        quotes = quotes.select("*", assumed(col("date").try_cast("date"), "load_date"))
    if "ingest_seq" not in quotes.columns:
        quotes = materialize(
            quotes.select("*", assumed(monotonically_increasing_id(), "ingest_seq"))
        )
    cast_columns = {
        field.name: col(field.name).try_cast(field.dataType)
        for field in DELIVERED_QUOTES
        if field.name in quotes.columns
        and quotes.schema[field.name].dataType != field.dataType
    }
    return quotes.withColumns(cast_columns).to(DELIVERED_QUOTES)


def assumed(value: Column, name: str) -> Column:
    """Tag a column as the default for a missing input column, valid only within that batch."""
    return value.alias(name, metadata={"assumed": True})


def is_defaulted_column(quotes: DataFrame, name: str) -> bool:
    return quotes.schema[name].metadata.get("assumed", False)


def unknown_domain_values(quotes: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return quoted categories and platforms missing from ``known_values``, with usage counts."""
    allowed_values = known_values.selectExpr("field_name", "known_value AS found_value")
    return (
        quotes.unpivot(
            ["sku_id", "ingest_seq"],
            ["category_l1", "platform"],
            "field_name",
            "found_value",
        )
        .filter("found_value IS NOT NULL")
        .groupBy("field_name", "found_value")
        .agg(
            expr("count(*) AS quote_count"),
            expr("count(DISTINCT sku_id) AS sku_count"),
            expr("min(ingest_seq) AS first_ingest_seq"),
        )
        .join(allowed_values, ["field_name", "found_value"], "left_anti")
    )


def build_calendar(spark: SparkSession, period: Period = INDEX_PERIOD) -> DataFrame:
    """Build the period's date dimension, with label, day number, and weekend and promotion flags."""
    days = spark.range(period.day_count).selectExpr(
        f"date_add(DATE '{period.start}', int(id)) AS date", "int(id) AS day_number"
    )
    return days.select(
        "date",
        dates.date_text("date").alias("label"),
        "day_number",
        dates.is_weekend("date").alias("is_weekend"),
        dates.is_promotion_day("date").alias("is_promo_day"),
    )


def calendar_coverage(quotes: DataFrame, period: Period = INDEX_PERIOD) -> DataFrame:
    """Join daily quote and SKU counts to the calendar. Missing days have zero counts."""
    daily_counts = (
        quotes.filter(period.covers())
        .groupBy("date")
        .agg(
            expr("count(*) AS quote_count"), expr("count(DISTINCT sku_id) AS sku_count")
        )
    )
    return (
        build_calendar(quotes.sparkSession, period)
        .join(daily_counts, "date", "left")
        .fillna(0)
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for a load: row count, mean price and total sales."""
    return df.selectExpr(
        "count(*) AS row_count", "avg(price) AS avg_price", "sum(sales) AS total_sales"
    )


def check_keys(quotes: DataFrame, period: Period = INDEX_PERIOD) -> DataFrame:
    """Check that date, SKU and platform are non-null and that dates fall within the period."""
    return _expect_no_violations(
        quotes,
        null_date=isnull("date"),
        null_sku_id=isnull("sku_id"),
        null_platform=isnull("platform"),
        date_out_of_range=~period.covers(),
    )


def check_domains(quotes: DataFrame, known_values: DataFrame) -> DataFrame:
    """Check that no quote has a category or platform outside the configured lists."""
    counts = unknown_domain_values(quotes, known_values).selectExpr(
        "sum(quote_count) FILTER (WHERE field_name = 'category_l1') AS unknown_category",
        "sum(quote_count) FILTER (WHERE field_name = 'platform') AS unknown_platform",
    )
    return _expect_zeros(counts.fillna(0))


def check_clean(clean_quotes: DataFrame) -> DataFrame:
    """Check that every clean quote has a positive price, non-negative sales and a name."""
    return _expect_no_violations(
        clean_quotes,
        clean_bad_price=~cleaning.has_price().eqNullSafe(True),
        clean_bad_sales=~cleaning.has_sales().eqNullSafe(True),
        clean_bad_name=~cleaning.has_name().eqNullSafe(True),
    )


def check_sku_coverage(
    quotes: DataFrame, clean_quotes: DataFrame, min_coverage: float = MIN_SKU_COVERAGE
) -> DataFrame:
    """Check that the fraction of SKUs retained after cleaning is at least ``min_coverage``."""
    coverage = (
        quotes.selectExpr("sku_id", "0 AS survives")
        .unionByName(clean_quotes.selectExpr("sku_id", "1 AS survives"))
        .filter("sku_id IS NOT NULL")
        .groupBy("sku_id")
        .agg(expr("max(survives) AS survives"))
        .selectExpr("'sku_coverage' AS check_name", "avg(survives) AS observed")
    )
    return _evaluate_checks(coverage, f"observed >= {min_coverage}")


def check_base_index(
    overall_index: DataFrame,
    base_date: date = BASE_DATE,
    tolerance: float = BASE_INDEX_TOLERANCE,
) -> DataFrame:
    """Check that the index is within ``tolerance`` of 100 on its base date."""
    base_index = overall_index.filter(col("date") == base_date)
    metrics = base_index.selectExpr(
        "'base_index' AS check_name", "max(index) AS observed"
    )
    return _evaluate_checks(metrics, f"abs(observed - 100) < {tolerance}")


def _expect_no_violations(df: DataFrame, **violations: Column) -> DataFrame:
    counts = (count_if(condition).alias(name) for name, condition in violations.items())
    return _expect_zeros(df.agg(*counts))


def _expect_zeros(counts: DataFrame) -> DataFrame:
    return _evaluate_checks(
        counts.unpivot([], counts.columns, "check_name", "observed"), "observed = 0"
    )


def _evaluate_checks(metrics: DataFrame, condition: str) -> DataFrame:
    return metrics.selectExpr(
        "check_name",
        "double(observed) AS observed",
        f"coalesce({condition}, false) AS passed",
    )
