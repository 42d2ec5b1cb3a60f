"""Parse CSV lines into typed quotes using each file's own header.

The input has one row per line: ``file_name``, ``line_text`` and a ``line_seq`` that orders a
file's lines. Headers are parsed into a per-file lookup of column positions and joined to the
lines, so a file never has to be processed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from pricetide.functions import csv_text
from pricetide.functions.dates import date_text, parse_date
from pricetide.operators.relational import with_pushdown_barrier
from pricetide.operators.skew import join_lookup
from pricetide.runtime.scratch import materialize
from pricetide.schemas import LABEL_COLUMNS, REQUIRED_QUOTE_COLUMNS, SKU_SUMMARY_KEY
from pricetide.settings import INDEX_PERIOD, Period

LOADED_COLUMNS = (*SKU_SUMMARY_KEY, "price", "sales")

# Files with any other suffix, such as in-progress uploads, are skipped.
QUOTE_FILE_SUFFIX = ".csv"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record into ``LOADED_COLUMNS``, or a ``reject_reason`` and ``rejected_text``.

    Columns missing from the file default to an empty string or 0. Empty fields become null.
    """
    return _validate_records(lines, _parse_headers(lines))


def parse_lines_single_pass(lines: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Parse lines like ``parse_lines``, but in a single pass, materializing the parsed records.

    ``first_lines`` provides the ``header`` for each ``file_name``. A header always fails record
    validation, so it is identified as the first rejected line of its file.
    """
    headers = _layouts(
        first_lines.withColumn(
            "header_seq", lit(None).cast(lines.schema["line_seq"].dataType)
        )
    )
    parsed = materialize(_validate_records(lines, headers))
    header_lines = (
        parsed.filter("reject_reason IS NOT NULL")
        .groupBy("file_name")
        .agg(F.min("line_seq").alias("line_seq"))
        .join(
            first_lines.filter("header NOT IN ('', '\ufeff')"), "file_name", "left_semi"
        )
    )
    rejected = parsed.filter("reject_reason IS NOT NULL").join(
        header_lines, ["file_name", "line_seq"], "left_anti"
    )
    return parsed.filter("reject_reason IS NULL").unionByName(rejected)


def accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reject_reason IS NULL").select(*LOADED_COLUMNS, "file_name")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter("reject_reason IS NOT NULL")
    return rejected.select("file_name", "reject_reason", "rejected_text")


def check_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing required columns, invalid record counts and pass/fail status."""
    headers = _parse_headers(lines)
    record_counts = (
        _parse_records(lines, headers)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS record_count"),
            expr("count_if(malformed) AS malformed_count"),
            expr("count_if(bad_price AND NOT malformed) AS bad_price_count"),
            expr("count_if(bad_sales AND NOT malformed) AS bad_sales_count"),
        )
    )
    missing_columns_sql = ", ".join(
        f"if({name}_at = 0, '{name}', NULL)" for name in REQUIRED_QUOTE_COLUMNS
    )
    pass_condition = "missing_columns = '' AND malformed_count + bad_price_count + bad_sales_count = 0"
    return (
        headers.selectExpr(
            "file_name", f"concat_ws(',', {missing_columns_sql}) AS missing_columns"
        )
        .join(record_counts, "file_name", "left")
        .fillna(0)
        .withColumn("passed", expr(pass_condition))
    )


def normalize_dates(lines: DataFrame, period: Period = INDEX_PERIOD) -> DataFrame:
    """Return each distinct date string with its normalized form, status and record count."""
    status = (
        when(isnull("day"), "invalid")
        .when(~period.covers("day"), "out_of_range")
        .when(expr("normalized != date_text"), "rewritten")
        .otherwise("ok")
    )
    return (
        _parse_records(lines, _parse_headers(lines))
        .filter("NOT malformed")
        .groupBy(expr("coalesce(date_text, '') AS date_text"))
        .agg(expr("count(*) AS record_count"))
        .withColumn("day", parse_date("date_text"))
        .withColumn("normalized", date_text("day"))
        .select("date_text", "normalized", status.alias("status"), "record_count")
    )


def _validate_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    reject_reason = expr(
        """CASE WHEN malformed THEN 'malformed' WHEN date IS NULL THEN 'date'
                WHEN bad_price THEN 'price' WHEN bad_sales THEN 'sales' END"""
    )
    column_exprs = {
        "date": "date",
        **{
            name: f"if({name}_at = 0, '', nullif({name}_text, ''))"
            for name in ("sku_id", *LABEL_COLUMNS)
        },
        **{name: f"if({name}_at = 0, 0, {name})" for name in ("price", "sales")},
    }
    return (
        _parse_records(lines, headers)
        .withColumn("reject_reason", reject_reason)
        .selectExpr(
            "line_seq",
            "file_name",
            *(
                f"if(reject_reason IS NULL, {sql}, NULL) AS {name}"
                for name, sql in column_exprs.items()
            ),
            "reject_reason",
            "if(reject_reason IS NULL, NULL, line_text) AS rejected_text",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header position, field count and 1-based column positions (0 if missing)."""
    first_lines = (
        lines.filter(col("file_name").endswith(QUOTE_FILE_SUFFIX))
        .groupBy("file_name")
        .agg(
            expr("min(line_seq) AS header_seq"),
            expr("min_by(line_text, line_seq) AS header"),
        )
    )
    return materialize(_layouts(first_lines))


def _layouts(first_lines: DataFrame) -> DataFrame:
    position_exprs = (
        f"int(coalesce(array_position(names, '{name}'), 0)) AS {name}_at"
        for name in REQUIRED_QUOTE_COLUMNS
    )
    return (
        first_lines.withColumn("header", csv_text.strip_byte_order_mark("header"))
        .withColumn("names", csv_text.split_fields("header"))
        .selectExpr(
            "file_name", "header_seq", "array_size(names) AS width", *position_exprs
        )
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the non-empty lines after each header into text fields and, if valid, typed values."""
    text_columns = {
        f"{name}_text": csv_text.field_text("fields", f"{name}_at")
        for name in LOADED_COLUMNS
    }
    typed_columns = {
        "date": parse_date("date_text"),
        "price": csv_text.parse_decimal("price_text"),
        "sales": csv_text.parse_long("sales_text"),
    }
    return (
        join_lookup(lines, headers, ["file_name"])
        .filter("line_seq IS DISTINCT FROM header_seq AND line_text != ''")
        .withColumn("fields", with_pushdown_barrier(csv_text.split_fields("line_text")))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .selectExpr(
            "*",
            "coalesce(array_size(fields) != width, true) AS malformed",
            "price_text != '' AND price IS NULL AS bad_price",
            "sales_text != '' AND sales IS NULL AS bad_sales",
        )
    )
