"""The sales-weighted price index at SKU, category and overall level.

Each level is weighted by same-day units sold and rounded to 2 decimal places before it is
aggregated into the next. A SKU without a base price has no index but keeps its weight, so new
SKUs bias the published index downward; ``matched_index`` is the variant that excludes them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnull,
    lag,
    lit,
    try_divide,
    when,
)

from pricetide.functions.numeric import (
    change_pct,
    round2,
    rounded_mean,
    rounded_weighted_mean,
)
from pricetide.operators.relational import keep_first, union_all
from pricetide.operators.skew import (
    Groups,
    RegularGroups,
    fits_broadcast,
    build_hot_key_predicate,
    join_lookup,
    apply_per_group,
)
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LABEL_COLUMNS
from pricetide.settings import BASE_DATE

# A SKU with more labels than this on the base date causes too much join fan-out for one task.
_BASE_ROWS_SKEW_THRESHOLD = 16


def base_prices(sku_days: DataFrame, base_date: date = BASE_DATE) -> DataFrame:
    """Return ``sku_id`` and ``base_price`` for each summary row on the base date."""
    base_date_df = sku_days.filter(col("date") == base_date)
    return base_date_df.selectExpr("sku_id", "avg_price AS base_price")


def materialize_base_prices(
    sku_days: DataFrame, base_date: date = BASE_DATE
) -> DataFrame:
    """Materialize ``base_prices`` for a summary that isn't stored, scanning only the base date."""
    return materialize(base_prices(sku_days, base_date))


def inherit_base_prices(base_df: DataFrame, identities: DataFrame) -> DataFrame:
    """Impute base prices for relaunched SKUs, which would otherwise bias the index downward.

    A SKU without a base price gets the mean base price of its ``group_id``, if there is one.
    """
    group_means = (
        base_df.join(identities, "sku_id")
        .groupBy("group_id")
        .agg(rounded_mean("base_price", places=2).alias("base_price"))
    )
    unmatched_skus = identities.join(base_df, "sku_id", "left_anti")
    imputed_prices = join_lookup(unmatched_skus, materialize(group_means), ["group_id"])
    return base_df.unionByName(imputed_prices.select(base_df.columns))


def with_base_price(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    """Left join each summary row to every base price of its SKU."""
    return _join_base_prices(sku_days, base_df).select(*sku_days.columns, "base_price")


def with_change_pct(
    series: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``prev`` and ``change_pct`` relative to each series' previous row, ignoring date gaps.

    The input is already aggregated by day, so window size grows with days, not with quote volume.
    """
    previous_index = lag("index").over(Window.partitionBy(*keys).orderBy(*order_by))
    return series.withColumn("prev", previous_index).withColumn(
        "change_pct", change_pct("index", "prev")
    )


def sku_index(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    """Add the base price, the index and the change from the previous row to each summary row.

    Rows are ordered by date, label and base price. The previous index is therefore the current
    price over the next lower base price or, if there is none, the previous price over the highest.
    This avoids a window over the joined rows. ``sku_days`` should be a stored table.
    """

    def add_previous_price(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_previous(
            df, ["date", *LABEL_COLUMNS], "avg_price", "previous_price"
        )

    previous_index = when(
        isnull("lower_base"), _index_expr("previous_price", "highest_base")
    ).otherwise(_index_expr("avg_price", "lower_base"))
    return (
        _with_sku_index(
            apply_per_group(sku_days, ["sku_id"], add_previous_price), base_df
        )
        .select(*sku_days.columns, "base_price", "index", previous_index.alias("prev"))
        .withColumn("change_pct", change_pct("index", "prev"))
    )


def category_levels(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    """Aggregate ``index`` and ``total_sales`` per day and category, as input to the upper levels.

    Given the base prices, days are independent, so a store can refresh them incrementally.
    A SKU with several base prices enters the index once for each, but its sales count once.
    """
    return (
        _with_sku_index(sku_days, base_df)
        .groupBy("date", expr("category_l1 AS category"))
        .agg(
            rounded_weighted_mean("index", "total_sales").alias("index"),
            expr("sum(if(lower_base IS NULL, total_sales, 0)) AS total_sales"),
        )
    )


def category_index(levels: DataFrame) -> DataFrame:
    """Return the category series from ``category_levels``, with day-on-day change."""
    return with_change_pct(
        levels.select("date", "category", "index"), ["category"], ["date"]
    )


def overall_index(levels: DataFrame) -> DataFrame:
    """Return the daily sales-weighted mean of ``category_levels``, with day-on-day change."""
    daily_index = levels.groupBy("date").agg(
        rounded_weighted_mean("index", "total_sales").alias("index")
    )
    return with_change_pct(daily_index, [], ["date"])


def union_index_levels(
    overall: DataFrame, categories: DataFrame, skus: DataFrame
) -> DataFrame:
    """Union the three levels into one long-format table, distinguished by ``index_type``.

    ``labels`` identifies and orders a SKU's rows within a day.
    """
    levels = [
        (overall, "overall", "'ALL'", "100D", "NULL"),
        (categories, "category", "category", "100D", "NULL"),
        (skus, "sku", "sku_id", "base_price", f"array({', '.join(LABEL_COLUMNS)})"),
    ]
    return union_all(
        series.selectExpr(
            "date",
            f"'{index_type}' AS index_type",
            f"{dimension} AS dimension_value",
            "index AS index_value",
            "change_pct",
            f"{base_value} AS base_value",
            f"CAST({labels} AS array<string>) AS labels",
        )
        for series, index_type, dimension, base_value, labels in levels
    )


def with_linked_change(indices: DataFrame, prior_indices: DataFrame) -> DataFrame:
    """Add ``linked_change``, treating each series as a continuation of ``prior_indices``."""
    series_keys = ["index_type", "dimension_value"]
    order_by = ["date", "labels", "base_value"]
    latest_prior_df = keep_first(
        prior_indices, series_keys, *map(desc, order_by)
    ).select(indices.columns)
    combined_df = indices.withColumn("is_own", lit(True)).union(
        latest_prior_df.withColumn("is_own", lit(False))
    )

    def add_previous_index(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.with_previous(df, order_by, "index_value", "prev")

    linked_df = apply_per_group(
        materialize(combined_df), series_keys, add_previous_index
    ).filter("is_own")
    return linked_df.select(
        *indices.columns, change_pct("index_value", "prev").alias("linked_change")
    )


def sku_sales_shares(sku_days: DataFrame) -> DataFrame:
    """Add each row's ``sales_share`` of its category's daily sales, or null if those are zero."""
    keys = ["date", "category_l1"]
    totals = materialize(
        sku_days.groupBy(keys).agg(expr("sum(total_sales) AS category_sales"))
    )
    share = expr("try_divide(total_sales, category_sales) AS sales_share")
    return join_lookup(sku_days, totals, keys).select(*sku_days.columns, share)


def category_contributions(levels: DataFrame) -> DataFrame:
    """Decompose the overall index's daily deviation from 100 into index points per category."""
    daily_sales = F.sum("total_sales").over(Window.partitionBy("date"))
    return levels.withColumn(
        "sales_share", try_divide("total_sales", daily_sales)
    ).selectExpr(
        "date",
        "category",
        "index",
        "sales_share",
        "sales_share * (index - 100) + 0D AS points",
    )


def matched_index(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    """Compute unrounded category and overall indices over the SKUs with a non-null index.

    ``matched_sales_share`` is the fraction of the day's sales that those SKUs cover.
    """
    category_totals = (
        _with_sku_index(sku_days, base_df)
        .groupBy("date", "category_l1")
        .agg(
            expr("sum(index * total_sales) AS weighted"),
            expr("sum(if(index IS NULL, 0, total_sales)) AS matched_sales"),
            expr("sum(total_sales) AS sales"),
        )
    )
    stack_expr = "stack(2, 'category', category_l1, 'overall', 'ALL')"
    return (
        category_totals.selectExpr(
            "*", f"{stack_expr} AS (index_type, dimension_value)"
        )
        .groupBy("date", "index_type", "dimension_value")
        .agg(
            expr("try_divide(sum(weighted), sum(matched_sales)) AS index"),
            expr("try_divide(sum(matched_sales), sum(sales)) AS matched_sales_share"),
        )
    )


def _with_sku_index(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    return _join_base_prices(sku_days, base_df).withColumn(
        "index", _index_expr("avg_price", "base_price")
    )


def _index_expr(price_col: str, base_price_col: str) -> Column:
    return round2(f"try_divide({price_col}, {base_price_col}) * 100")


def _join_base_prices(sku_days: DataFrame, base_df: DataFrame) -> DataFrame:
    """Left join each ``base_price`` of a SKU, with the next ``lower_base`` and ``highest_base``.

    Rows of SKUs with many base prices are repartitioned round-robin before the join fans out.
    Detecting these SKUs takes an extra scan of ``base_df``, so it should come from a stored table.
    """

    def add_lower_and_highest_base(prices: DataFrame, groups: Groups) -> DataFrame:
        prices = groups.with_previous(
            prices, ["base_price"], "base_price", "lower_base"
        )
        return groups.with_totals(prices, highest_base=F.max("base_price"))

    regular_groups = RegularGroups(["sku_id"])
    is_hot_key = build_hot_key_predicate(base_df, ["sku_id"], _BASE_ROWS_SKEW_THRESHOLD)
    if is_hot_key is None:
        return sku_days.join(
            add_lower_and_highest_base(base_df, regular_groups), "sku_id", "left"
        )
    regular_df = sku_days.filter(~is_hot_key).join(
        add_lower_and_highest_base(base_df.filter(~is_hot_key), regular_groups),
        "sku_id",
        "left",
    )
    skewed_base_df = materialize(
        apply_per_group(
            base_df.filter(is_hot_key), ["sku_id"], add_lower_and_highest_base
        )
    )
    num_partitions = int(base_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_df = sku_days.filter(is_hot_key).repartition(num_partitions)
    return regular_df.unionByName(
        skewed_df.join(
            (
                broadcast(skewed_base_df)
                if fits_broadcast(skewed_base_df)
                else skewed_base_df
            ),
            "sku_id",
        )
    )
