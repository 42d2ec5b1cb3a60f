"""The warehouse's serving layer: load and query the tables that analysts read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from pricetide.functions.dates import year_month
from pricetide.operators import rankings, sales_index, series
from pricetide.operators.quality import control_totals
from pricetide.operators.relational import union_all
from pricetide.plans.datasets import IndexDatasets
from pricetide.runtime.scratch import materialize, scratch_scope
from pricetide.runtime.session import run_concurrently
from pricetide.settings import INDEX_PERIOD, Period
from pricetide.sources import formats
from pricetide.sources.warehouse import (
    CATEGORY_SUMMARY,
    INDICES,
    OVERALL_SUMMARY,
    SKU_SUMMARY,
    Warehouse,
    in_months,
    get_distinct_months,
)


def _category_ranking(indices: DataFrame) -> DataFrame:
    categories = indices.filter("index_type = 'category'")
    column_mapping = {"dimension_value": "category", "index_value": "index"}
    return rankings.category_ranking(categories.withColumnsRenamed(column_mapping))


class CannedQuery(NamedTuple):
    """A canned query's source table, transformation and optional category filter column."""

    table: str
    answer: Callable[[DataFrame], DataFrame]
    category_column: str | None = None


CANNED_QUERIES = {
    "overview": CannedQuery(OVERALL_SUMMARY, rankings.first_days),
    "category": CannedQuery(CATEGORY_SUMMARY, rankings.first_category_days, "category"),
    "top_sku": CannedQuery(SKU_SUMMARY, rankings.top_sku_days, "category_l1"),
    "best_sellers": CannedQuery(
        SKU_SUMMARY, rankings.category_best_sellers, "category_l1"
    ),
    "trend": CannedQuery(INDICES, series.overall_trend),
    "category_ranking": CannedQuery(INDICES, _category_ranking, "dimension_value"),
    "series": CannedQuery(INDICES, series.summarise_series, "dimension_value"),
}


def load_serving_tables(
    warehouse: Warehouse, datasets: IndexDatasets, period: Period = INDEX_PERIOD
) -> None:
    """Overwrite ``period`` in the category, overall and index tables, within the datasets' months.

    Other dates are preserved, and each series' ``change_pct`` is recomputed at both boundaries of
    the new rows, so incremental loads produce the same tables as a full load.
    """
    months = get_distinct_months(datasets.sku_daily_summary)
    if not months:
        return
    categories = datasets.category_daily_summary
    overall = datasets.overall_daily_summary
    indices = datasets.all_indices
    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_rows(
                CATEGORY_SUMMARY, categories, months, period.covers()
            ),
            lambda: warehouse.replace_rows(
                OVERALL_SUMMARY, overall, months, period.covers()
            ),
            lambda: _merge_indices(warehouse, indices, months, period),
        )


def _merge_indices(
    warehouse: Warehouse, indices: DataFrame, months: set[int], period: Period
) -> None:
    """Merge new index rows, rewriting a later month only if its ``change_pct`` needs correcting."""
    retained = warehouse.read(INDICES).filter(~(in_months(months) & period.covers()))
    if not retained.isEmpty():
        is_earlier = col("ym") < min(months)
        rows_to_link = indices.unionByName(retained.filter(~is_earlier).drop("ym"))
        linked = materialize(
            sales_index.with_linked_change(rows_to_link, retained.filter(is_earlier))
        )
        months = months | get_distinct_months(
            linked.filter("linked_change != change_pct")
        )
        indices = linked.withColumns(
            {"change_pct": col("linked_change"), "ym": year_month("date")}
        )
        indices = indices.filter(in_months(months))
    warehouse.replace(INDICES, indices, lambda partition: partition["ym"] in months)


def run_canned_query(
    warehouse: Warehouse,
    name: str,
    period: Period | None = None,
    category: str | None = None,
) -> DataFrame:
    """Run one of ``CANNED_QUERIES``, optionally filtered by period and category."""
    table, transform, category_column = CANNED_QUERIES[name]
    rows = warehouse.read(table, period)
    if category is None:
        return transform(rows)
    if category_column is None:
        raise ValueError(f"{name} is about the whole market and takes no category")
    category_filter = col(category_column) == category
    # Filter after ranking, so that a category's rank doesn't depend on the filter.
    if name == "category_ranking":
        return transform(rows).filter(category_filter)
    return transform(rows.filter(category_filter))


def briefing(
    warehouse: Warehouse, day: date | None = None, category: str | None = None
) -> DataFrame:
    """Return the top-rising categories with their best sellers, for one day or every day.

    A category with no best sellers gets a single row with ``sku_place`` set to 0.
    """
    period = day and Period.of(day)
    top_categories = run_canned_query(
        warehouse, "category_ranking", period, category
    ).withColumnsRenamed({"dimension_value": "category", "place": "category_place"})
    best_sellers = run_canned_query(warehouse, "best_sellers", period, category)
    return (
        top_categories.join(
            best_sellers.withColumnRenamed("place", "sku_place"),
            ["date", "category"],
            "left",
        )
        .fillna({"sku_place": 0})
        .orderBy("date", "category_place", "sku_place")
    )


def ask(
    warehouse: Warehouse,
    query: str,
    parameters: Mapping[str, Any] | None = None,
    day: date | None = None,
    category: str | None = None,
) -> DataFrame:
    """Run 'tables', 'inventory', 'briefing' or a canned query by name; run anything else as SQL.

    ``day`` and ``category`` filter the briefing and canned queries. In SQL they are bound to
    ``:date`` and ``:category``.
    """
    if query == "tables":
        return warehouse.listing()
    if query == "inventory":
        return warehouse.inventory()
    if query == "briefing":
        return briefing(warehouse, day, category)
    if query in CANNED_QUERIES:
        return run_canned_query(warehouse, query, day and Period.of(day), category)
    return warehouse.query(
        query, {"date": day, "category": category, **(parameters or {})}
    )


def export(result: DataFrame, folder: str) -> DataFrame:
    """Write a query result to the ``tsv`` and ``json`` subfolders, and read the JSON back.

    The result is materialized once, so both exports contain the same rows in the same order.
    """
    spark = result.sparkSession
    with scratch_scope(spark):
        numbered = materialize(
            result.withColumn("_position", monotonically_increasing_id())
        )
        ordered = numbered.orderBy("_position").drop("_position")
        run_concurrently(
            spark,
            lambda: formats.write_tsv(ordered, f"{folder}/tsv"),
            lambda: formats.write_json_lines(ordered, f"{folder}/json"),
        )
    return formats.read_json_lines(spark, f"{folder}/json", result.schema)


def check_reloads(warehouse: Warehouse, loads: Mapping[str, DataFrame]) -> DataFrame:
    """Prove that the warehouse can create, empty, fill and drop a table.

    The named loads go in turn into a scratch table made for the purpose. Returns the control
    totals measured on that table after each.
    """
    spark = warehouse.spark
    table = f"{warehouse.database}.reload_check_{uuid4().hex}"
    schema_ddl = "date date, sku_id string, price double, sales bigint"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet")
    try:
        totals = []
        for name, rows in loads.items():
            spark.sql(f"TRUNCATE TABLE {table}")
            rows.select(spark.table(table).columns).write.insertInto(table)
            load_totals = control_totals(spark.table(table))
            totals.append(
                materialize(load_totals.select(lit(name).alias("load_name"), "*"))
            )
        return union_all(totals)
    finally:
        spark.sql(f"DROP TABLE {table}")
