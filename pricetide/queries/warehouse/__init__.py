"""Warehouse jobs, each run against a new, empty database in scratch space."""

from __future__ import annotations

import math
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, map_from_arrays

from pricetide.operators import cleaning, quote_lines, rankings, summaries
from pricetide.operators.relational import union_all
from pricetide.plans import warehouse_compaction, warehouse_import, warehouse_serving
from pricetide.queries import inputs
from pricetide.runtime.scratch import materialize, new_scratch_path
from pricetide.runtime.session import run_concurrently
from pricetide.sources import formats, quote_files
from pricetide.sources.warehouse import CLEAN, INDICES, RAW, SKU_SUMMARY, Warehouse

MONTHLY_BRAND_TURNOVER = """
    SELECT ym AS year_month, brand, count(*) AS quote_count, sum(sales) AS total_sales,
           sum(price * sales) AS revenue
    FROM dwd_clean_prices
    GROUP BY ym, brand
"""

# Predefined briefings and their (day, category) filters.
BRIEFINGS = {
    "all": (None, None),
    "day": (date(2023, 6, 30), None),
    "day_category": (date(2023, 6, 30), "通讯影音"),
}


def warehouse_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the folder of quote files and return the stored SKU summary."""
    warehouse = _new_warehouse(spark)
    warehouse_import.import_folder(warehouse, _create_import_folder(spark, data_dir))
    return warehouse.read(SKU_SUMMARY).drop("ym")


def warehouse_import_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each file exactly once across three attempts and return the stored totals per file.

    The files are split into two loads. The first attempt is interrupted during the second load,
    the next resumes and completes the import, and the last is a no-op.
    """
    warehouse = _new_warehouse(spark)
    folder = _create_import_folder(spark, data_dir)
    file_count = len(quote_files.find_quote_files(spark, folder).names)
    files_per_load = max(1, math.ceil(file_count / 2))
    last_load_id = min(2, file_count)
    warehouse_import.import_new_files(
        warehouse, folder, files_per_load, lambda load_id: load_id == last_load_id
    )
    warehouse_import.import_new_files(warehouse, folder)
    warehouse_import.import_new_files(warehouse, folder)
    return warehouse_import.imported_files(warehouse)


def load_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quote files into the raw table and return it."""
    warehouse = _new_warehouse(spark)
    warehouse_import.load_raw(warehouse, inputs.lines(spark, data_dir))
    return warehouse.read(RAW).select(*quote_lines.LOADED_COLUMNS)


def clean_quotes_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the quote files, and return the warehouse's lightly cleaned table."""
    return (
        _import_quotes(_new_warehouse(spark), data_dir)
        .read(CLEAN)
        .drop("ym", "load_id")
    )


def warehouse_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the category, overall and index tables, and return the stored index table."""
    return (
        _populate_serving_tables(_new_warehouse(spark), data_dir)
        .read(INDICES)
        .drop("labels", "ym")
    )


def warehouse_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables and list each with its size and date range."""
    return _full_warehouse(spark, data_dir).inventory()


def warehouse_briefing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top-gaining categories and their best sellers, and read the exports back."""
    warehouse = _full_warehouse(spark, data_dir)
    results = []
    for briefing_name, (day, category) in BRIEFINGS.items():
        briefing_df = warehouse_serving.briefing(warehouse, day, category)
        exported_df = warehouse_serving.export(
            briefing_df, new_scratch_path(spark, briefing_name)
        )
        results.append(exported_df.select(lit(briefing_name).alias("request"), "*"))
    return union_all(results)


def warehouse_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the quote files in three loads, compact the tables, and return monthly statistics."""
    warehouse = _new_warehouse(spark)
    lines = inputs.lines(spark, data_dir)
    file_name_rows = lines.select("file_name").distinct().collect()
    file_names = sorted(
        name
        for (name,) in file_name_rows
        if name.endswith(quote_lines.QUOTE_FILE_SUFFIX)
    )
    for load_index in range(3):
        warehouse_import.import_lines(
            warehouse, lines.filter(col("file_name").isin(file_names[load_index::3]))
        )

    def count_files_by_month(table: str) -> Column:
        counts = warehouse_compaction.file_counts(warehouse, table) or {0: 0}
        counts_by_month = map_from_arrays(lit(list(counts)), lit(list(counts.values())))
        return counts_by_month[col("ym")].cast("long")

    initial_file_counts = {
        table: count_files_by_month(table)
        for table in warehouse_compaction.COMPACTED_TABLES
    }
    warehouse_compaction.compact(warehouse)
    return union_all(
        warehouse.read(table)
        .groupBy(lit(table).alias("table_name"), "ym")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT sku_id) AS sku_count"),
            expr("coalesce(sum(sales), 0) AS total_sales"),
        )
        .withColumns(
            {"files_before": files_before, "files_after": count_files_by_month(table)}
        )
        .withColumnRenamed("ym", "year_month")
        for table, files_before in initial_file_counts.items()
    )


def warehouse_sql_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ask the warehouse for monthly brand turnover in SQL, export it, and read the export back."""
    warehouse = _import_quotes(_new_warehouse(spark), data_dir)
    turnover = warehouse_serving.ask(warehouse, MONTHLY_BRAND_TURNOVER)
    return warehouse_serving.export(turnover, new_scratch_path(spark, "export"))


def top_sku_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling SKU-days in the quote files, as the warehouse summarises them."""
    accepted_quotes = quote_lines.accepted_rows(
        quote_lines.parse_lines(inputs.lines(spark, data_dir))
    )
    return rankings.top_sku_days(
        summaries.basic_sku_daily(cleaning.apply_basic_cleaning(accepted_quotes))
    )


def index_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored overall index series as TSV for charting and read it back."""
    trend = warehouse_serving.run_canned_query(
        _populate_serving_tables(_new_warehouse(spark), data_dir), "trend"
    )
    folder = new_scratch_path(spark, "trend")
    formats.write_tsv(trend, folder)
    return formats.read_tsv(spark, folder, trend.schema)


def table_reload_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals for a table loaded with all clean quotes, then with the first fifty."""
    columns = ["ingest_seq", "date", "sku_id", "price", "sales"]
    clean_quotes = materialize(inputs.clean(spark, data_dir).select(columns))
    loads = {"full": clean_quotes, "sample": rankings.get_earliest_quotes(clean_quotes)}
    return warehouse_serving.check_reloads(_new_warehouse(spark), loads)


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.create(
        spark, f"prices_{uuid4().hex}", new_scratch_path(spark, "warehouse")
    )


def _full_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _new_warehouse(spark)
    run_concurrently(
        spark,
        lambda: _import_quotes(warehouse, data_dir),
        lambda: _populate_serving_tables(warehouse, data_dir),
    )
    return warehouse


def _create_import_folder(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "import")
    quote_files.restore_files(inputs.lines(spark, data_dir), folder)
    return folder


def _import_quotes(warehouse: Warehouse, data_dir: str) -> Warehouse:
    warehouse_import.import_lines(warehouse, inputs.lines(warehouse.spark, data_dir))
    return warehouse


def _populate_serving_tables(warehouse: Warehouse, data_dir: str) -> Warehouse:
    datasets = inputs.index_datasets(warehouse.spark, data_dir)
    warehouse_serving.load_serving_tables(warehouse, datasets)
    return warehouse
