"""Skew-aware per-group calculations and joins.

A window function processes a whole group in one task. That is the cheapest plan for regular groups
but a bottleneck for a best-selling SKU. ``apply_per_group`` therefore uses two strategies:

* regular groups share one shuffle and use window functions (``RegularGroups``);
* skewed groups (hot keys) are spread over many tasks, and only a few aggregates per group are
  combined and broadcast back (``SkewedGroups``).

Both strategies process every row and give the same exact result, so the choice only affects speed.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    max_by,
    median,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import BooleanType, DateType, NumericType

from pricetide.operators.relational import join_null_safe, union_all
from pricetide.runtime.scratch import materialize

# Session config keys: the row threshold for a hot key, and the size limits for a broadcast.
HOT_GROUP_ROWS = "spark.pricetide.hotGroupRows"
BROADCAST_ROWS = "spark.pricetide.broadcastRows"
BROADCAST_BYTES = "spark.pricetide.broadcastBytes"
# Session config key: the target rows per task when groups are range-partitioned by key.
TASK_ROWS = "spark.pricetide.taskRows"
_DEFAULTS = {
    HOT_GROUP_ROWS: 100_000,
    BROADCAST_ROWS: 1_000_000,
    BROADCAST_BYTES: 64 << 20,
    TASK_ROWS: 400_000,
}

# Fewer rows than this don't justify the overhead of a separate task, even on an idle core.
_MIN_TASK_ROWS = 10_000

# Limits the broadcast size for skewed groups. Any further group holds under 1/10,000 of the rows,
# which is acceptable for one task, and is treated as a regular group.
_MAX_HOT_GROUPS = 10_000

# Expected number of sampled rows for a group at the hot key threshold. Sets the sample fraction.
_PROBE_ROWS_PER_HOT_GROUP = 200

GroupTransform = Callable[[DataFrame, "Groups"], DataFrame]


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform(rows, groups)`` to the regular and skewed groups and union the results.

    Estimating group sizes takes an extra scan of the key columns, so ``rows`` should be cheap to
    read. Pass a cheaper superset of ``rows`` as ``sized_by`` to estimate from that instead.
    """
    return union_all(per_route(rows, keys, transform, sized_by))


def per_route(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
) -> list[DataFrame]:
    """Return the parts that ``apply_per_group`` unions: regular groups, then any skewed groups.

    A union loses the partitioning of the regular groups, so a later aggregation shuffles all rows
    again. Aggregating each part separately shuffles only the skewed groups.
    """
    is_hot_key = build_hot_key_predicate(rows if sized_by is None else sized_by, keys)
    if is_hot_key is None:
        return [transform(rows, RegularGroups(keys))]
    regular_df = transform(rows.filter(~is_hot_key), RegularGroups(keys))
    return [regular_df, transform(rows.filter(is_hot_key), SkewedGroups(keys))]


def apply_per_group_ordered(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Like ``apply_per_group``, but range-partition by key, scaling partitions with the row count.

    The result can be written partitioned by its first key without another shuffle. Computing the
    range bounds takes an extra scan of ``rows``, and only skewed groups are shuffled a second time.
    """
    return union_ordered(per_route_in_order(rows, keys, transform, sized_by), keys[0])


def per_route_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    transform: GroupTransform,
    sized_by: DataFrame | None = None,
) -> list[DataFrame]:
    """Like ``per_route``, but split the regular groups into range partitions of bounded size."""
    sized_by = rows if sized_by is None else sized_by
    row_count = sized_by.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(row_count / _get_int_conf(rows, TASK_ROWS) / parallelism)
    max_partitions = math.ceil(
        row_count / min(_MIN_TASK_ROWS, _get_int_conf(rows, TASK_ROWS))
    )
    num_partitions = max(1, min(task_waves * parallelism, max_partitions))

    def partition_and_transform(df: DataFrame, groups: Groups) -> DataFrame:
        if isinstance(groups, SkewedGroups):
            return transform(df, groups)
        return transform(df.repartitionByRange(num_partitions, *keys), groups)

    return per_route(rows, keys, partition_and_transform, sized_by)


def union_ordered(dfs: Sequence[DataFrame], first_key: str) -> DataFrame:
    """Union the results of ``per_route_in_order``, keeping rows clustered by ``first_key``."""
    regular_df, *skewed_dfs = dfs
    return union_all(
        [regular_df, *(df.hint("rebalance", first_key) for df in skewed_dfs)]
    )


def with_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of each group's non-null values as ``output_col``."""
    return apply_per_group(
        rows, keys, lambda df, groups: groups.with_median(df, value_col, output_col)
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join (inner or left-sided) to a narrow lookup that has unique keys and is cheap to read.

    A lookup within the broadcast limits is broadcast to avoid shuffling the facts. A larger one
    uses a shuffle join, except for the facts' hot keys, whose few lookup rows are broadcast.
    """
    keys = list(keys)
    if facts.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(f"{keys} must have the same types on both sides of a lookup")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    is_hot_key = build_hot_key_predicate(facts, keys)
    if is_hot_key is None:
        return facts.join(lookup, keys, how)
    skewed_df = facts.filter(is_hot_key).join(
        broadcast(lookup.filter(is_hot_key)), keys, how
    )
    return facts.filter(~is_hot_key).join(lookup, keys, how).unionByName(skewed_df)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a table is within the session's row and byte limits for a broadcast."""
    variable_width_exprs = (
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in lookup.schema
        if not isinstance(field.dataType, (NumericType, DateType, BooleanType))
    )
    row_bytes_expr = " + ".join([f"{8 * len(lookup.columns)}L", *variable_width_exprs])
    row_count, total_bytes = lookup.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_expr}), 0)"
    ).first()
    return row_count <= _get_int_conf(
        lookup, BROADCAST_ROWS
    ) and total_bytes <= _get_int_conf(lookup, BROADCAST_BYTES)


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the row count is within the session's limit for a single task."""
    return rows.count() <= _get_int_conf(rows, TASK_ROWS)


def build_hot_key_predicate(
    rows: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys found by sampling, or None if there are none."""
    threshold = threshold or _get_int_conf(rows, HOT_GROUP_ROWS)
    sample_fraction = min(1.0, _PROBE_ROWS_PER_HOT_GROUP / threshold)
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_keys = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(expr(f"{key_hash} AS key_hash"))
        .count()
        .filter(f"count > {threshold * sample_fraction}")
        .orderBy(desc("count"))
        .take(_MAX_HOT_GROUPS)
    )
    if not hot_keys:
        return None
    hash_literals = ", ".join(f"{row.key_hash}L" for row in hot_keys)
    return expr(f"{key_hash} IN ({hash_literals})")


class Groups(ABC):
    """Calculations over rows grouped by ``keys``. Each adds columns and preserves every row."""

    def __init__(self, keys: Sequence[str]):
        self.keys = tuple(keys)
        self._window = Window.partitionBy(*keys)

    @abstractmethod
    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregates over the whole group, such as its count or a sum."""

    @abstractmethod
    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        """Add the exact median, averaging the two middle values when the count is even."""

    @abstractmethod
    def with_running_total(
        self, rows: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
    ) -> DataFrame:
        """Add the sum of ``amount`` through the current row. ``order_by`` must have no ties."""

    @abstractmethod
    def with_previous(
        self, rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add ``value_col`` lagged by one row. ``order_by`` must have no ties."""

    @abstractmethod
    def per_subgroup(
        self, rows: DataFrame, keys: Sequence[str], transform: GroupTransform
    ) -> DataFrame:
        """Apply ``transform`` to the subgroups defined by the additional ``keys``."""

    @abstractmethod
    def end_pass(self, rows: DataFrame) -> DataFrame:
        """End one iteration, materializing the result if needed to avoid recomputation."""


class RegularGroups(Groups):
    """Groups that each fit in a single task. Successive calculations reuse one shuffle."""

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return rows.withColumns(
            {name: agg.over(self._window) for name, agg in aggregates.items()}
        )

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        return rows.withColumn(output_col, median(value_col).over(self._window))

    def with_running_total(
        self, rows: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
    ) -> DataFrame:
        cumulative_window = self._window.orderBy(*order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return rows.withColumn(output_col, F.sum(amount).over(cumulative_window))

    def with_previous(
        self, rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        return rows.withColumn(
            output_col, lag(value_col).over(self._window.orderBy(*order_by))
        )

    def per_subgroup(
        self, rows: DataFrame, keys: Sequence[str], transform: GroupTransform
    ) -> DataFrame:
        return transform(rows, RegularGroups((*self.keys, *keys)))

    def end_pass(self, rows: DataFrame) -> DataFrame:
        return rows


class SkewedGroups(Groups):
    """A bounded number of arbitrarily large groups.

    Ordered calculations range-partition the groups into consecutive slices, one per task. Broadcast
    tables have one row per group, or per group and slice, regardless of group size.
    """

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return _join_group_aggregates(
            rows, materialize(rows.groupBy(*self.keys).agg(*agg_exprs)), self.keys
        )

    def with_median(
        self, rows: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        value_counts = rows.groupBy(*self.keys, value_col).agg(
            count(value_col).alias("_count")
        )
        sliced_df, slice_groups = self._slice(value_counts, [value_col])
        median_slices = (
            self._slice_totals(sliced_df, col("_count"))
            .withColumn("_size", F.sum("_total").over(self._window))
            .filter("_size BETWEEN 2 * _before AND 2 * (_before + _total)")
        )
        value_counts = _join_group_aggregates(
            sliced_df, median_slices, slice_groups.keys
        )
        value_counts = slice_groups.with_running_total(
            value_counts, [value_col], col("_count"), "_through"
        )
        lower_median = (
            f"min({value_col}) FILTER (WHERE 2 * (_before + _through) >= _size)"
        )
        upper_median = (
            f"min({value_col}) FILTER (WHERE 2 * (_before + _through) > _size)"
        )
        medians = value_counts.groupBy(*self.keys).agg(
            expr(f"{lower_median} / 2 + {upper_median} / 2").alias(output_col)
        )
        return _join_group_aggregates(rows, materialize(medians), self.keys)

    def with_running_total(
        self, rows: DataFrame, order_by: Sequence[str], amount: Column, output_col: str
    ) -> DataFrame:
        sliced_df, slice_groups = self._slice(rows, order_by)
        partial_df = slice_groups.with_running_total(
            sliced_df, order_by, amount, output_col
        )
        return (
            _join_group_aggregates(
                partial_df, self._slice_totals(sliced_df, amount), slice_groups.keys
            )
            .withColumn(output_col, expr(f"_before + {output_col}"))
            .drop("_slice", "_total", "_before")
        )

    def with_previous(
        self, rows: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        sliced_df, slice_groups = self._slice(rows, order_by)
        boundary_values = (
            sliced_df.groupBy(*slice_groups.keys)
            .agg(max_by(value_col, struct(*order_by)).alias("_handed_over"))
            .withColumn(
                "_handed_over", lag("_handed_over").over(self._window.orderBy("_slice"))
            )
        )
        partial_df = slice_groups.with_previous(
            sliced_df, order_by, value_col, output_col
        )
        partial_df = slice_groups.with_running_total(
            partial_df, order_by, lit(1), "_position"
        )
        return (
            _join_group_aggregates(partial_df, boundary_values, slice_groups.keys)
            .withColumn(
                output_col, expr(f"if(_position = 1, _handed_over, {output_col})")
            )
            .drop("_slice", "_position", "_handed_over")
        )

    def per_subgroup(
        self, rows: DataFrame, keys: Sequence[str], transform: GroupTransform
    ) -> DataFrame:
        return apply_per_group(rows, (*self.keys, *keys), transform)

    def end_pass(self, rows: DataFrame) -> DataFrame:
        return materialize(rows)

    def _slice(
        self, rows: DataFrame, order_by: Sequence[str]
    ) -> tuple[DataFrame, RegularGroups]:
        """Add range partition IDs as ``_slice``, materialized so all readers see the same bounds."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned_df = rows.repartitionByRange(num_partitions, *self.keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", spark_partition_id())
        )
        return sliced_df, RegularGroups((*self.keys, "_slice"))

    def _slice_totals(self, sliced_df: DataFrame, amount: Column) -> DataFrame:
        """Sum ``amount`` per group for each slice (``_total``) and earlier slices (``_before``)."""
        running_total = F.sum("_total").over(self._window.orderBy("_slice"))
        totals = sliced_df.groupBy(*self.keys, "_slice").agg(
            F.sum(amount).alias("_total")
        )
        return totals.withColumn("_before", running_total - col("_total"))


def _join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join aggregates of at most ``_MAX_HOT_GROUPS`` rows plus one per slice boundary."""
    return join_null_safe(rows, broadcast(aggregates_df), keys)


def _get_int_conf(rows: DataFrame, conf_key: str) -> int:
    return int(rows.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
