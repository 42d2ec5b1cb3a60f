"""Approximate statistics on valid quotes, using sketches that don't grow with category size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from pricetide.operators.skew import join_lookup
from pricetide.operators.summaries import filter_categorised
from pricetide.runtime.scratch import materialize

PERCENTILES = (10, 50, 90, 99)

# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_PRECISION = 14

HEAVY_SELLER_PERCENT = 1


def price_quantiles(
    valid_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = RANK_ACCURACY,
) -> DataFrame:
    """Compute approximate price percentiles per day and category. Each is an observed price."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_exprs = (
        f"prices[{i}] AS p{percentile}" for i, percentile in enumerate(percentiles)
    )
    return (
        filter_categorised(valid_df)
        .groupBy("date", "category")
        .agg(
            expr("count(*) AS quote_count"),
            percentile_approx("price", fractions, accuracy).alias("prices"),
        )
        .selectExpr("date", "category", "quote_count", *percentile_exprs)
    )


def daily_coverage_sketches(
    valid_df: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Count quotes and build mergeable HLL sketches of SKUs and shops per day and category."""

    def build_sketch(column: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        hashed_values = when(isnotnull(column), xxhash64(column))
        return hll_sketch_agg(hashed_values, precision)

    return (
        filter_categorised(valid_df)
        .groupBy("date", "category")
        .agg(
            expr("count(*) AS quote_count"),
            build_sketch("sku_id").alias("skus"),
            build_sketch("shop_id").alias("shops"),
        )
    )


def coverage_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and monthly distinct SKUs and shops per category from the daily sketches."""
    stack_expr = (
        "stack(2, 'day', date, 'month', trunc(date, 'month')) AS (period, period_start)"
    )
    return (
        sketches.selectExpr("*", stack_expr)
        .groupBy("period", "period_start", "category")
        .agg(
            expr("sum(quote_count) AS quote_count"),
            expr("hll_sketch_estimate(hll_union_agg(skus)) AS sku_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(shops)) AS shop_estimate"),
        )
    )


def heavy_sellers(
    valid_df: DataFrame, min_percent: float = HEAVY_SELLER_PERCENT
) -> DataFrame:
    """Return the SKUs that account for at least ``min_percent`` of their category's units sold.

    Partial aggregation per SKU reduces the quotes to the size of the catalogue before the shuffle,
    so ``units_estimate`` needs no sketch and is exact.
    """
    sku_totals = materialize(
        filter_categorised(valid_df)
        .groupBy("category", "sku_id")
        .agg(expr("sum(sales) AS units_estimate"))
    )
    category_totals = sku_totals.groupBy("category").agg(
        expr("sum(units_estimate) AS category_units")
    )
    return join_lookup(sku_totals, materialize(category_totals), ["category"]).filter(
        f"category_units > 0 AND units_estimate * 100BD >= category_units * {min_percent}BD"
    )
