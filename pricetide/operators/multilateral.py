"""Multilateral price indices, which compare all periods at once to avoid chain drift.

Each method needs only a few period-by-period matrices, which are sums over items. Tasks compute
partial sums for their partition by matrix multiplication, and Spark aggregates the results.
The size of the remaining problem for each series depends on its number of periods, not its
number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_from_unix_date, lit

from pricetide.functions.dates import month_start, week_start
from pricetide.operators.price_history import filter_valid_prices
from pricetide.operators.summaries import filter_categorised

GEKS_WINDOW_WEEKS = 13

# A panel has one row per ``series``, ``item`` and ``period``, plus any measure columns.
_PANEL_KEY = ("series", "item", "period")


def geks_index(clean: DataFrame) -> DataFrame:
    """Compute the weekly GEKS-Törnqvist index per category (first week = 100).

    Each week is compared with the first through every week that shares SKUs with both.
    ``link_weeks`` is the number of these linking weeks.
    """
    # By time reversal, the Törnqvist index from the first week to a is the inverse of a to the first.
    log_index_from_first = -F.expr("max(if(b = first_week, a_to_b, NULL))").over(
        Window.partitionBy("series", "a")
    )
    return (
        _weekly_comparisons(clean)
        .withColumn("first_week", F.min("a").over(Window.partitionBy("series")))
        .withColumn("first_to_a", log_index_from_first)
        .groupBy(F.expr("series AS category"), F.expr("b AS week"))
        .agg(
            F.expr("count(first_to_a) AS link_weeks"),
            F.expr("100 * exp(avg(first_to_a + a_to_b)) AS index"),
        )
    )


def rolling_geks_index(
    clean: DataFrame, window_weeks: int = GEKS_WINDOW_WEEKS
) -> DataFrame:
    """Compute a rolling GEKS-Törnqvist index, mean-spliced so published weeks are never revised.

    Each week is linked to every earlier week in its window by that window's GEKS comparison. Its
    index is the geometric mean of the implied levels, and ``splice_weeks`` counts the links used.
    """

    def apply_mean_splice(comparisons: pd.DataFrame) -> pd.DataFrame:
        weeks = pd.Index(sorted(set(comparisons["a"])))
        log_ratios = np.full((len(weeks), len(weeks)), np.nan)
        log_ratios[
            weeks.get_indexer(comparisons["a"]), weeks.get_indexer(comparisons["b"])
        ] = comparisons["a_to_b"]
        window_starts = weeks.searchsorted(
            [week - timedelta(weeks=window_weeks - 1) for week in weeks]
        )
        log_levels = np.zeros(len(weeks))
        splice_counts = np.zeros(len(weeks), np.int64)
        for end, start in enumerate(window_starts[1:], 1):
            linked_log_ratios = (
                log_ratios[start:end, start : end + 1]
                + log_ratios[start : end + 1, end]
            )
            implied_log_levels = (
                pd.DataFrame(linked_log_ratios).mean(axis=1) + log_levels[start:end]
            )
            log_levels[end], splice_counts[end] = (
                implied_log_levels.mean(),
                implied_log_levels.count(),
            )
        return pd.DataFrame(
            {
                "category": comparisons["series"].iloc[0],
                "week": weeks,
                "window_weeks": np.arange(len(weeks)) - window_starts + 1,
                "splice_weeks": splice_counts,
                "index": 100 * np.exp(log_levels),
            }
        )

    window_comparisons = _weekly_comparisons(clean).where(
        f"abs(datediff(a, b)) < {7 * window_weeks}"
    )
    schema = "category string, week date, window_weeks bigint, splice_weeks bigint, index double"
    return window_comparisons.groupBy("series").applyInPandas(apply_mean_splice, schema)


def geary_khamis_index(clean: DataFrame) -> DataFrame:
    """Compute the weekly Geary-Khamis index per category (first week = 100).

    Substituting the SKU reference prices into the weekly price levels gives equations that are
    linear in the inverse levels, so they are solved directly rather than iteratively.
    """
    item_units = F.sum("units").over(Window.partitionBy("series", "item"))
    cross_products = sum_period_cross_products(
        _weekly_sales(clean).withColumn("item_units", item_units),
        {
            "items": ("1", "1"),
            "value": ("value", "1"),
            "revalued": ("units / item_units", "value"),
        },
    )
    equations = cross_products.selectExpr(
        "*", "if(a = b, value, 0) - revalued AS factor", "0D AS constant"
    )
    return _solve_linear_systems(equations, first_value=1.0).selectExpr(
        "series AS category",
        "period AS week",
        "items AS sku_count",
        "100 / solution AS index",
    )


def time_product_dummy_index(prices: DataFrame) -> DataFrame:
    """Compute a monthly index by least-squares regression of log price on product and month effects.

    Uses every product in the price files. Subtracting product means removes the product fixed
    effects, leaving one normal equation per month.
    """
    product_window = Window.partitionBy("item")
    panel = (
        filter_valid_prices(prices)
        .groupBy(F.expr("product_id AS item"), month_start("date").alias("period"))
        .agg(F.expr("avg(ln(price)) AS log_price"))
        .withColumns(
            {
                "series": lit("ALL"),
                "months": count("*").over(product_window),
                "centred": col("log_price") - avg("log_price").over(product_window),
            }
        )
    )
    cross_products = sum_period_cross_products(
        panel,
        {
            "items": ("1", "1"),
            "overlap": ("1 / months", "1"),
            "constant": ("centred", "1"),
        },
    )
    equations = cross_products.withColumn(
        "factor", F.expr("if(a = b, items, 0) - overlap")
    )
    return _solve_linear_systems(equations, first_value=0.0).selectExpr(
        "period AS month", "items AS product_count", "100 * exp(solution) AS index"
    )


def sum_period_cross_products(
    panel: DataFrame, expr_pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Sum cross products over the items shared by each pair of periods ``a``, ``b`` in a series.

    ``expr_pairs`` maps each output column to two SQL expressions over the panel. The first is
    evaluated in ``a``, the second in ``b``, and their product is summed. Period pairs with no
    shared items are omitted.
    """
    measures = list(
        dict.fromkeys(["1", *(expr for pair in expr_pairs.values() for expr in pair)])
    )
    measure_columns = {measure: f"measure_{i}" for i, measure in enumerate(measures)}
    measures_sql = ", ".join(
        f"double({measure}) AS {name}" for measure, name in measure_columns.items()
    )
    item_histories = (
        panel.selectExpr(
            "series",
            "item",
            f"struct(unix_date(period) AS day, {measures_sql}) AS entry",
        )
        .groupBy("series", "item")
        .agg(F.expr("collect_list(entry) AS history"))
        .selectExpr(
            "series",
            *(f"history.{name}" for name in ("day", *measure_columns.values())),
        )
    )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for series, items in batch.groupby("series"):
                days, col_indices = np.unique(
                    np.concatenate(items["day"].values), return_inverse=True
                )
                row_indices = np.repeat(np.arange(len(items)), items["day"].map(len))
                matrices = {
                    measure: np.zeros((len(items), len(days))) for measure in measures
                }
                for measure, matrix in matrices.items():
                    matrix[row_indices, col_indices] = np.concatenate(
                        items[measure_columns[measure]].values
                    )
                a, b = np.nonzero(matrices["1"].T @ matrices["1"])
                partial_sums = {
                    name: (matrices[expr_a].T @ matrices[expr_b])[a, b]
                    for name, (expr_a, expr_b) in expr_pairs.items()
                }
                yield pd.DataFrame(
                    {"series": series, "a": days[a], "b": days[b], **partial_sums}
                )

    schema = "series string, a int, b int, " + ", ".join(
        f"{name} double" for name in expr_pairs
    )
    return (
        item_histories.mapInPandas(compute_partial_sums, schema)
        .groupBy(
            "series",
            *(date_from_unix_date(period_col).alias(period_col) for period_col in "ab"),
        )
        .agg(*(F.sum(name).alias(name) for name in expr_pairs))
    )


def _weekly_comparisons(clean: DataFrame) -> DataFrame:
    """Compute the log Törnqvist index ``a_to_b`` per category for week pairs that share SKUs."""
    panel = _weekly_sales(clean).withColumn("log_price", F.expr("ln(value / units)"))
    cross_products = sum_period_cross_products(
        panel,
        {
            "value_a": ("value", "1"),
            "value_a_log_a": ("value * log_price", "1"),
            "value_a_log_b": ("value", "log_price"),
            "value_b": ("1", "value"),
            "value_b_log_a": ("log_price", "value"),
            "value_b_log_b": ("1", "value * log_price"),
        },
    )
    log_geo_laspeyres = "(value_a_log_b - value_a_log_a) / value_a"
    log_geo_paasche = "(value_b_log_b - value_b_log_a) / value_b"
    log_tornqvist = F.expr(f"({log_geo_laspeyres} + {log_geo_paasche}) / 2")
    return cross_products.select("series", "a", "b", log_tornqvist.alias("a_to_b"))


def _weekly_sales(clean: DataFrame) -> DataFrame:
    """Build a panel of sales ``value`` and ``units`` per category, SKU and week."""
    return (
        filter_categorised(clean)
        .where("sales > 0")
        .withColumnsRenamed({"category": "series", "sku_id": "item"})
        .withColumn("period", week_start("date"))
        .groupBy(*_PANEL_KEY)
        .agg(F.expr("sum(price * sales) AS value"), F.expr("sum(sales) AS units"))
    )


def _solve_linear_systems(equations: DataFrame, first_value: float) -> DataFrame:
    """Solve, per series, ``sum(factor * x[b]) = constant`` for each period ``a``.

    The earliest period is fixed at ``first_value``. Periods not connected to it through a chain
    of shared items have no defined level and get a null ``solution``.
    """

    def solve_series(entries: pd.DataFrame) -> pd.DataFrame:
        diagonal = entries[entries["a"] == entries["b"]].sort_values("a")
        periods = pd.Index(diagonal["a"])
        indices = periods.get_indexer(entries["a"]), periods.get_indexer(entries["b"])
        coefficients = np.zeros((len(periods), len(periods)))
        coefficients[indices] = entries["factor"]
        adjacency = np.zeros_like(coefficients, dtype=bool)
        adjacency[indices] = True

        reachable = adjacency[0]
        while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
            reachable = expanded
        unknowns = np.flatnonzero(reachable)[1:]

        solution = np.full(len(periods), np.nan)
        solution[0] = first_value
        constants = (
            diagonal["constant"].to_numpy()[unknowns]
            - coefficients[unknowns, 0] * first_value
        )
        solution[unknowns] = np.linalg.solve(
            coefficients[np.ix_(unknowns, unknowns)], constants
        )
        return diagonal[["series"]].assign(
            period=diagonal["a"],
            items=diagonal["items"].astype("int64"),
            solution=solution,
        )

    schema = "series string, period date, items bigint, solution double"
    return equations.groupBy("series").applyInPandas(solve_series, schema)
