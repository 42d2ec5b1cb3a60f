"""The warehouse's import directory: UTF-8 CSV files of quotes, one record per line."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.quote_lines import QUOTE_FILE_SUFFIX, parse_lines_single_pass
from pricetide.sources.deliveries import FileSet, write_named_files


def find_quote_files(spark: SparkSession, input_dir: str) -> FileSet:
    """Find the completed CSV files in a directory by their suffix."""
    files = FileSet.find(spark, input_dir)
    return files.named(name for name in files.names if name.endswith(QUOTE_FILE_SUFFIX))


def read_lines(files: FileSet) -> DataFrame:
    """Read LF- or CRLF-terminated lines as ``line_seq``, ``file_name`` and ``line_text``.

    ``line_seq`` values are only comparable within a single scan.
    """
    return files.scan("text", "value string", lineSep="\n").selectExpr(
        "position AS line_seq",
        "file_name",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def scan_files(files: FileSet) -> DataFrame:
    """Parse the files like ``parse_lines``, in a single pass, and materialize the result."""
    first_part_paths = {
        name: path for path, name in sorted(files.names_by_path.items(), reverse=True)
    }
    headers = files.at(first_part_paths.values()).first_lines()
    columns = {
        "file_name": pa.array(list(first_part_paths), pa.string()),
        "header": pa.array(
            [line.decode(errors="replace") for line in headers.values()], pa.string()
        ),
    }
    return parse_lines_single_pass(
        read_lines(files), files.spark.createDataFrame(pa.table(columns))
    )


def restore_files(lines_df: DataFrame, output_dir: str) -> None:
    """Restore an import directory from an archived table of lines."""
    write_named_files(
        lines_df.select("file_name", "line_seq", "line_text"),
        "line_seq",
        output_dir,
        "text",
    )
