"""Generic DataFrame operations shared by the price operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, desc, explode, lit

from pricetide.settings import Period


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the group limit both before and after the shuffle, so each task shuffles at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in sort order. Null keys compare equal."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def keep_last(df: DataFrame, keys: Sequence[str], sequence_col: str) -> DataFrame:
    """Keep the row with the highest ``sequence_col`` per key, even if its values are null."""
    return keep_first(df, keys, desc(sequence_col))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Supports inner and left join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into each filter on its result.

    Filters on a generator's output can't be pushed below it, and exploding a single-element array
    returns the value unchanged.
    """
    return explode(array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``dataset`` name and ``row_count`` of each DataFrame."""
    return union_all(
        df.select(lit(name).alias("dataset"), F.expr("count(*) AS row_count"))
        for name, df in datasets.items()
    )


def collect_distinct_dates(df: DataFrame, period: Period) -> list[date]:
    """Collect the sorted, distinct ``date`` values within ``period``, which bounds the result size."""
    distinct_dates = df.filter(period.covers()).select("date").distinct()
    return sorted(row.date for row in distinct_dates.collect())
