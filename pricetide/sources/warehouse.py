"""The warehouse: six catalog tables, partitioned by month and sorted by date and key."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetide.functions.dates import year_month
from pricetide.operators.relational import union_all
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import materialize
from pricetide.schemas import SKU_DAY_KEY, SKU_SUMMARY_KEY
from pricetide.settings import Period

RAW = "ods_raw_prices"
CLEAN = "dwd_clean_prices"
SKU_SUMMARY = "dws_sku_daily_summary"
CATEGORY_SUMMARY = "dws_category_daily_summary"
OVERALL_SUMMARY = "dws_overall_daily_summary"
INDICES = "ads_price_index_daily"

# Data type and comment for each column, shared across tables.
COLUMNS = {
    "date": ("date", "Day quoted"),
    "sku_id": ("string", "Article"),
    "product_name": ("string", "Title of the article"),
    "category_l1": ("string", "Category"),
    "category_l2": ("string", "Subcategory"),
    "category": ("string", "Category"),
    "brand": ("string", "Brand"),
    "price": ("double", "Unit price"),
    "sales": ("bigint", "Units sold"),
    "avg_price": ("double", "Mean price"),
    "total_sales": ("bigint", "Units sold"),
    "record_count": ("bigint", "Number of quotes"),
    "sku_count": ("bigint", "Number of distinct SKUs"),
    "total_skus": ("bigint", "Number of distinct SKUs"),
    "total_records": ("bigint", "Number of quotes"),
    "index_type": ("string", "Level of the series: overall, category or sku"),
    "dimension_value": ("string", "ALL, the category or the SKU"),
    "index_value": ("double", "Price index"),
    "change_pct": ("double", "Percentage change from the previous row of the series"),
    "base_value": ("double", "Base price for a SKU, otherwise 100"),
    "labels": (
        "array<string>",
        "Name, categories and brand of a SKU, which order its rows in a day",
    ),
    "file_name": ("string", "File that the row was imported from"),
    "load_id": (
        "int",
        "Number of the load: from 1 up in the import ledger, otherwise from 0 down",
    ),
    "ym": ("int", "Month of the date, as year * 100 + month"),
}


@dataclass(frozen=True)
class TableLayout:
    comment: str
    columns: tuple[str, ...]
    sorted_by: tuple[str, ...]
    partitioned_by: tuple[str, ...] = ("ym",)


TABLES = {
    RAW: TableLayout(
        "Quotes as imported",
        (*SKU_SUMMARY_KEY, "price", "sales", "file_name"),
        SKU_DAY_KEY,
        ("ym", "load_id"),
    ),
    CLEAN: TableLayout(
        "Imported quotes with a valid price, sales and name",
        (*SKU_SUMMARY_KEY, "price", "sales"),
        SKU_DAY_KEY,
        ("ym", "load_id"),
    ),
    SKU_SUMMARY: TableLayout(
        "Daily summary per SKU",
        (*SKU_SUMMARY_KEY, "avg_price", "total_sales", "record_count"),
        SKU_DAY_KEY,
    ),
    CATEGORY_SUMMARY: TableLayout(
        "Daily summary per category",
        ("date", "category", "avg_price", "total_sales", "sku_count"),
        ("date", "category"),
    ),
    OVERALL_SUMMARY: TableLayout(
        "Daily summary of the market",
        ("date", "avg_price", "total_sales", "total_skus", "total_records"),
        ("date",),
    ),
    INDICES: TableLayout(
        "Daily price indices at all levels",
        (
            "date",
            "index_type",
            "dimension_value",
            "index_value",
            "change_pct",
            "base_value",
            "labels",
        ),
        ("date", "index_type", "dimension_value"),
    ),
}

PartitionSpec = Mapping[str, int]

# The current database is shared by all threads in a session, so switching it requires a lock.
_CURRENT_DATABASE_LOCK = Lock()


class Warehouse:
    """The warehouse tables of one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.database = database

    @classmethod
    def create(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Create the database and any missing tables, preserving existing rows.

        Existing partitions under ``location`` are recovered, so no persistent metastore is needed.
        """
        warehouse = cls(spark, database)
        statement = f"CREATE DATABASE IF NOT EXISTS {database}"
        if location:
            spark.sql(
                f"{statement} LOCATION ?", [filesystem.qualify_path(spark, location)]
            )
        else:
            spark.sql(statement)
        for table in TABLES.keys() - warehouse.table_names():
            warehouse._create_table(table)
        return warehouse

    @cached_property
    def location(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def table_names(self) -> list[str]:
        table_rows = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def partitions(self, table: str) -> list[PartitionSpec]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.database}.{table}"
        ).collect()
        return [
            {
                name: int(value)
                for name, value in re.findall(r"(\w+)=(-?\d+)", row.partition)
            }
            for row in partition_rows
        ]

    def read(self, table: str, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to a period with partition pruning by month."""
        df = self.spark.table(f"{self.database}.{table}")
        if period is None:
            return df
        partition_filter = f"ym BETWEEN {period.start:%Y%m} AND {period.end:%Y%m}"
        return df.filter(partition_filter).filter(period.covers())

    def replace(
        self, table: str, df: DataFrame, predicate: Callable[[PartitionSpec], bool]
    ) -> None:
        """Overwrite the partitions matching ``predicate`` with ``df``.

        Dynamic partition overwrite stages its output separately from files left by killed jobs, but
        only replaces partitions that receive rows. Matching partitions left unchanged are cleared.
        """
        target_partitions = filter(predicate, self.partitions(table))
        previous_files = [
            (partition, self._files(table, partition))
            for partition in target_partitions
        ]
        self._laid_out(table, df).write.insertInto(
            f"{self.database}.{table}", overwrite=True
        )
        for partition, files in previous_files:
            if files and self._files(table, partition) == files:
                self.clear(table, partition)

    def replace_rows(
        self, table: str, df: DataFrame, months: Collection[int], condition: Column
    ) -> None:
        """Replace the rows in ``months`` that match ``condition`` with ``df``, keeping the rest."""
        if any(partition["ym"] in months for partition in self.partitions(table)):
            retained_df = self.read(table).filter(in_months(months) & ~condition)
            columns = TABLES[table].columns
            df = df.select(*columns).union(materialize(retained_df.select(*columns)))
        self.replace(table, df, lambda partition: partition["ym"] in months)

    def clear(self, table: str, partition: PartitionSpec) -> None:
        """Truncate a partition and drop it from the catalog."""
        qualified_name = f"{self.database}.{table}"
        spec = f"PARTITION ({_format_partition_spec(partition, ', ')})"
        nulls = ", ".join("NULL" for _ in TABLES[table].columns)
        self.spark.sql(
            f"INSERT OVERWRITE {qualified_name} {spec} SELECT {nulls} LIMIT 0"
        )
        self.spark.sql(f"ALTER TABLE {qualified_name} DROP IF EXISTS {spec}")

    def adopt(self, table: str, partition: PartitionSpec, source_dir: str) -> None:
        """Move the data files of a folder, given relative to the warehouse, into a partition."""
        qualified_name = f"{self.database}.{table}"
        partition_dir = f"{table}/{_format_partition_spec(partition, '/')}"
        self.spark.sql(
            f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS PARTITION ({_format_partition_spec(partition, ', ')})"
        )
        files = filesystem.list_names(self.spark, f"{self.location}/{source_dir}")
        moves = {f"{source_dir}/{file}": f"{partition_dir}/{file}" for file in files}
        filesystem.move_within(self.spark, self.location, moves)
        self.spark.catalog.refreshTable(qualified_name)

    def file_sizes(self, table: str, partition: PartitionSpec) -> list[int]:
        return filesystem.file_sizes(
            self.spark,
            f"{self.location}/{table}/{_format_partition_spec(partition, '/')}",
        )

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this database.

        It is wrapped in a subquery, so a statement that would modify a table fails to parse.
        """
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.database)
            try:
                return self.spark.sql(
                    f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", parameters
                )
            finally:
                catalog.setCurrentDatabase(previous_database)

    def listing(self) -> DataFrame:
        """Return each table's name and comment, using only catalog metadata."""
        tables = [
            table
            for table in self.spark.catalog.listTables(self.database)
            if not table.isTemporary
        ]
        rows = sorted((table.name, table.description) for table in tables)
        return self.spark.createDataFrame(rows, "table_name string, comment string")

    def inventory(self) -> DataFrame:
        """Return the row count, month count and date range of each table in the database."""
        return union_all(
            self.read(table).selectExpr(
                f"'{table}' AS table_name",
                "count(*) AS row_count",
                "count(DISTINCT trunc(date, 'month')) AS month_count",
                "min(date) AS first_date",
                "max(date) AS last_date",
            )
            for table in self.table_names()
        )

    def _create_table(self, table: str) -> None:
        layout = TABLES[table]
        path = f"{self.location}/{table}"
        has_data = filesystem.exists(self.spark, path)
        columns = ", ".join(
            "{} {} COMMENT '{}'".format(name, *COLUMNS[name])
            for name in (*layout.columns, *layout.partitioned_by)
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.database}.{table} ({columns})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({', '.join(layout.partitioned_by)})
                COMMENT '{layout.comment}' LOCATION :path""",
            {"path": path},
        )
        if has_data:
            self.spark.catalog.recoverPartitions(f"{self.database}.{table}")

    def _files(self, table: str, partition: PartitionSpec) -> list[str]:
        partition_dir = (
            f"{self.location}/{table}/{_format_partition_spec(partition, '/')}"
        )
        return filesystem.list_names(self.spark, partition_dir)

    @staticmethod
    def _laid_out(table: str, df: DataFrame) -> DataFrame:
        """Select, rebalance and sort the data to match the table's layout.

        Rebalancing by date keeps the file count per day low while splitting large days across tasks.
        """
        layout = TABLES[table]
        return (
            df.withColumn("ym", year_month("date"))
            .select(*layout.columns, *layout.partitioned_by)
            .hint("rebalance", "date")
            .sortWithinPartitions(*layout.partitioned_by, *layout.sorted_by)
        )


def get_distinct_months(df: DataFrame) -> set[int]:
    """Return the distinct months in the ``date`` column as ``ym`` values."""
    return {
        row.ym for row in df.select(year_month("date").alias("ym")).distinct().collect()
    }


def in_months(months: Collection[int]) -> Column:
    return col("ym").isin(sorted(months))


def _format_partition_spec(partition: PartitionSpec, separator: str) -> str:
    return separator.join(f"{name}={value}" for name, value in partition.items())
