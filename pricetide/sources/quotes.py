"""Read raw quotes for the sales-weighted index from Parquet or CSV files that share a header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, regexp_replace, trim
from pyspark.sql.types import IntegralType, StructField

from pricetide.operators.quality import assumed, conform_quotes
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize
from pricetide.schemas import DELIVERED_QUOTES
from pricetide.sources.formats import read_csv_as_strings


def read_quotes(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read quotes from a file or directory, validate them and conform them to the schema."""
    if file_format == "csv":
        return conform_quotes(_read_csv(spark, path))
    return conform_quotes(spark.read.load(path, file_format))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns by header name. Failed casts raise for price and sales, else become null."""
    raw_df = read_csv_as_strings(spark, path, recursiveFileLookup="true")
    if "ingest_seq" not in raw_df.columns:
        raw_df = _add_ingest_seq(raw_df)
    present_fields = (
        field for field in DELIVERED_QUOTES if field.name in raw_df.columns
    )
    typed_cols = {field.name: _cast_field(raw_df, field) for field in present_fields}
    _validate_numeric_fields(
        raw_df,
        {name: typed_cols[name] for name in ("price", "sales") if name in typed_cols},
    )
    return raw_df.select(*typed_cols.values())


def _cast_field(raw_df: DataFrame, field: StructField) -> Column:
    """Cast a column to the field's type, returning null for invalid values.

    Integer columns with nulls are often exported as floats, so ``10.0`` is accepted as an integer.
    """
    column = col(field.name)
    if raw_df.schema[field.name].dataType == field.dataType:
        return column
    if isinstance(field.dataType, IntegralType):
        column = regexp_replace(column, r"(?<=[0-9])\.0*$", "")
    return column.try_cast(field.dataType).alias(field.name)


def _validate_numeric_fields(
    raw_df: DataFrame, numeric_cols: Mapping[str, Column]
) -> None:
    """Raise ``ValueError`` if a non-blank value can't be cast to its numeric type."""
    is_invalid = {
        name: (trim(name) != "") & column.isNull()
        for name, column in numeric_cols.items()
    }
    counts = raw_df.select(
        F.count("*"), *(count_if(condition) for condition in is_invalid.values())
    ).first()
    for name, count in zip(is_invalid, counts[1:]):
        if count:
            example = raw_df.filter(is_invalid[name]).first()[name]
            raise ValueError(
                f"{name} must be numeric, but {count} values aren't, as {example!r}"
            )


def _add_ingest_seq(scan_df: DataFrame) -> DataFrame:
    """Add ``ingest_seq``, ordered by file path and then row position, without sorting the data."""
    df = materialize(
        scan_df.selectExpr(
            "*",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _start",
            "monotonically_increasing_id() AS _id",
        )
    )
    split_keys = ["_path", "_start"]
    splits_df = df.groupBy(split_keys).agg(
        expr("count(*) AS size"), expr("max(_id) AS last_id")
    )
    offset = F.sum("size").over(Window.orderBy(split_keys)) - col("last_id")
    offsets_df = materialize(splits_df.select(*split_keys, offset.alias("_shift")))
    ingest_seq = assumed(expr("_id + _shift"), "ingest_seq")
    return join_lookup(df, offsets_df, split_keys).select("*", ingest_seq)
