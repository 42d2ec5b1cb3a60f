"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, time, timedelta
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide import schemas
from pricetide.functions.dates import price_file_name
from pricetide.queries.definitions import build_definition_sql
from pricetide.settings import BASE_DATE, BASKET_RULES
from pricetide.sources.tables import RAW_TABLES

Record = dict[str, Any]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is the sales index base date (a Thursday)."""
    return BASE_DATE + timedelta(days=day_number - 1)


def cpi_day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is the CPI base date."""
    return BASKET_RULES.base_date + timedelta(days=day_number - 1)


def make_quote_records(overrides: Iterable[Record]) -> list[Record]:
    """Build valid, on-time quotes for one SKU from different shops, with per-record overrides."""
    records = []
    for ingest_seq, override in enumerate(overrides, start=1):
        quote_date = override.get("date") or day(1)
        defaults = {
            "ingest_seq": ingest_seq,
            "date": quote_date,
            "sku_id": "A",
            "product_id": "P",
            "product_name": "name",
            "category_l1": "c1",
            "category_l2": "sub",
            "brand": "brand",
            "platform": "web",
            "shop_id": f"S{ingest_seq}",
            "price": 10.0,
            "sales": 5,
            "is_promo": 0,
            "collect_time": datetime.combine(quote_date, time(12)),
            "load_date": quote_date,
        }
        records.append(defaults | override)
    return records


def make_arrow_table(records: Iterable[Record | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, records: Iterable[Record | tuple], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_quotes_df(spark: SparkSession, overrides: Iterable[Record]) -> DataFrame:
    return make_df(spark, make_quote_records(overrides), schemas.DELIVERED_QUOTES)


def make_prices_df(
    spark: SparkSession, prices: Iterable[tuple[int, int, float | None]]
) -> DataFrame:
    """Rows of the daily price files from ``(day number, product_id, price)``, in that order."""
    records = [
        (row_seq, price_file_name(cpi_day(day_number)), product_id, price)
        for row_seq, (day_number, product_id, price) in enumerate(prices)
    ]
    return make_df(spark, records, schemas.DAILY_PRICES)


def make_lines_df(spark: SparkSession, files: Mapping[str, Iterable[str]]) -> DataFrame:
    return make_df(spark, make_line_records(files), schemas.FILE_LINES)


def make_line_records(files: Mapping[str, Iterable[str]]) -> list[tuple]:
    file_lines = [(name, line) for name, lines in files.items() for line in lines]
    return [(line_seq, *line) for line_seq, line in enumerate(file_lines)]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all or selected columns of a result as sorted tuples, with nulls first."""
    if columns:
        result = result.select(list(columns))
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(rows(actual), rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's SQL definition in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in RAW_TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(build_definition_sql(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    return tuple(map(_value_sort_key, row))


def _value_sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _values_match(found: Any, expected: Any) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected
