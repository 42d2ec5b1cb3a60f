"""CPI input files: two master tables and one price file per day, all GBK CSV with headers.

    categories.csv
    products.csv
    daily_price/daily_prices_YYYYMMDD.csv

Columns are resolved by header name. IDs are read as strings with integer values normalized, so that
``10.0`` in one file matches ``10`` in another.
"""

from __future__ import annotations

import csv
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pricetide.functions.dates import is_price_file
from pricetide.operators.relational import union_all
from pricetide.runtime.session import empty_dataframe, run_concurrently
from pricetide.schemas import DOUBLE, LONG, TEXT, build_schema
from pricetide.sources.deliveries import ROW_POSITION_EXPR, FileSet, write_named_files
from pricetide.sources.formats import CSV_OPTIONS, read_csv_as_strings

ENCODING = "GBK"
CATEGORIES_FILE = "categories.csv"
PRODUCTS_FILE = "products.csv"
PRICES_FOLDER = "daily_price"

# Assume single-line records by default so that Spark can split each file across tasks.
_OPTIONS = {**CSV_OPTIONS, "encoding": ENCODING, "multiLine": "false"}

_PRICE_COLUMNS = ("product_id", "price")
_EMPTY_PRICES_SCHEMA = build_schema(
    row_seq=LONG, file_name=TEXT, product_id=TEXT, price=DOUBLE
)


def write_input_folder(
    categories: DataFrame, products: DataFrame, prices: DataFrame, folder: str
) -> None:
    """Write the three tables to a new input folder, each ordered by ``row_seq``."""
    run_concurrently(
        prices.sparkSession,
        lambda: write_master(categories, f"{folder}/{CATEGORIES_FILE}"),
        lambda: write_master(products, f"{folder}/{PRODUCTS_FILE}"),
        lambda: write_price_files(prices, f"{folder}/{PRICES_FOLDER}"),
    )


def write_master(master_df: DataFrame, path: str) -> None:
    _enable_java_charsets(master_df.sparkSession)
    master_df.orderBy("row_seq").drop("row_seq").write.options(**_OPTIONS).csv(path)


def write_price_files(
    prices: DataFrame, folder: str, header: Sequence[str] = _PRICE_COLUMNS
) -> None:
    _enable_java_charsets(prices.sparkSession)
    write_named_files(
        prices.select("file_name", "row_seq", *header),
        "row_seq",
        folder,
        "csv",
        **_OPTIONS,
    )


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """Read a master table with row order in ``row_seq`` and numeric ``weight`` and ``hierarchy``.

    Only files with line breaks inside quoted fields must be parsed whole, one file per task.
    """
    _enable_java_charsets(spark)
    master_df = read_csv_as_strings(spark, path, encoding=ENCODING)
    typed_columns = {
        **{
            name: _normalize_id(name)
            for name in ("product_id", "category_id", "parent_id")
        },
        "weight": F.expr("try_cast(weight AS double)"),
        "hierarchy": _normalize_id("hierarchy").try_cast("int"),
    }
    return master_df.selectExpr(f"{ROW_POSITION_EXPR} AS row_seq", "*").withColumns(
        {
            name: expr
            for name, expr in typed_columns.items()
            if name in master_df.columns
        }
    )


class PriceFiles:
    """Reader for a folder of daily price files. Files with the same header are read in one scan.

    ``skipped`` lists the files that are ignored because their name has no valid date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        _enable_java_charsets(spark)
        all_files = FileSet.find(spark, folder)
        self.skipped = [name for name in all_files.names if not is_price_file(name)]
        self._files = all_files.named(filter(is_price_file, all_files.names))
        self._layouts = _group_by_header(self._files)

    @property
    def names(self) -> list[str]:
        return self._files.names

    def read(self, only_file: str | None = None) -> DataFrame:
        """Read ``row_seq``, ``file_name``, ``product_id`` and ``price`` from one or all files."""
        names = self._files.names if only_file is None else [only_file]
        scans = [
            _scan_prices(files.named(names), header) for header, files in self._layouts
        ]
        return (
            union_all(scans)
            if scans
            else empty_dataframe(self._files.spark, _EMPTY_PRICES_SCHEMA)
        )


def _group_by_header(files: FileSet) -> list[tuple[list[str], FileSet]]:
    """Group files by header, raising ``ValueError`` if a required column is missing."""
    paths_by_header = defaultdict(list)
    for path, line in files.first_lines(skip_blank=True).items():
        header_text = (
            line.removeprefix(BOM_UTF8).partition(b"\r")[0].decode(ENCODING, "replace")
        )
        header = tuple(next(csv.reader([header_text])))
        if not set(_PRICE_COLUMNS) <= set(header):
            name = files.names_by_path[path]
            raise ValueError(
                f"{name} must have the columns {' and '.join(_PRICE_COLUMNS)}"
            )
        paths_by_header[header].append(path)
    return [
        (list(header), files.at(paths)) for header, paths in paths_by_header.items()
    ]


def _scan_prices(files: FileSet, header: list[str]) -> DataFrame:
    schema = ", ".join(f"field_{index} string" for index in range(len(header)))
    return files.scan("csv", schema, **_OPTIONS).select(
        col("position").alias("row_seq"),
        "file_name",
        _normalize_id(f"field_{header.index('product_id')}").alias("product_id"),
        F.expr(f"try_cast(field_{header.index('price')} AS double) AS price"),
    )


def _normalize_id(column: str) -> Column:
    """Normalize integer-valued IDs to plain digits, leaving other strings unchanged."""
    decimal_expr = f"try_cast({column} AS decimal(38, 12))"
    return F.expr(
        f"""CASE WHEN {column} RLIKE '^[1-9][0-9]*$' THEN {column}
                 WHEN {decimal_expr} % 1 = 0 THEN string(floor({decimal_expr})) ELSE {column} END"""
    )


def _enable_java_charsets(spark: SparkSession) -> None:
    """Enable all Java charsets, since Spark accepts only a few by default."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
