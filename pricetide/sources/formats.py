"""Read and write CSV, TSV and JSON files that are compatible with other tools.

Strings keep their commas, quotes, line breaks and surrounding whitespace. In JSON, missing values
are written as null, never as NaN and never omitted.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json
from pyspark.sql.types import StructType

from pricetide.functions.numeric import finite
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import new_scratch_path

# Spark's defaults escape quotes with a backslash and trim values; standard CSV does neither.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_JSON_OPTIONS = {"ignoreNullFields": "false"}
_ENDS_INSIDE_QUOTES = r"""^(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z"""

# Session config: maximum number of quotes for which datasets are published uncompressed.
MAX_UNCOMPRESSED_ROWS_CONF = "spark.pricetide.plainTextRows"
_DEFAULT_MAX_UNCOMPRESSED_ROWS = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


def get_compression_options(rows: DataFrame) -> Mapping[str, str]:
    """Return gzip writer options for large datasets, as text is about 10x the size of Parquet."""
    max_rows = int(
        rows.sparkSession.conf.get(
            MAX_UNCOMPRESSED_ROWS_CONF, str(_DEFAULT_MAX_UNCOMPRESSED_ROWS)
        )
    )
    return _GZIP_OPTIONS if rows.count() > max_rows else {}


def read_csv_as_strings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read CSV files that share a header, with every column as a string.

    ``multiLine`` is enabled only if a quoted field contains a line break. Finding record boundaries
    then requires reading from the start of a file, so Spark can't split it across tasks.
    """
    lines_df = spark.read.options(**options).text(path)
    is_multiline = not lines_df.filter(
        col("value").rlike(_ENDS_INSIDE_QUOTES)
    ).isEmpty()
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    return reader.csv(path, enforceSchema=False, multiLine=is_multiline)


def overwrite_output(
    rows: DataFrame, output_dir: str, file_format: str, **options: str
) -> None:
    """Write rows to a directory, overwriting any previous output.

    Spark's overwrite would clear any directory, so raise ``FileExistsError`` if it has other files.
    """
    for name in filesystem.list_names(rows.sparkSession, output_dir):
        if not name.startswith("part-"):
            raise FileExistsError(
                f"{output_dir} is not an earlier output: it holds {name}"
            )
    rows.write.save(output_dir, file_format, mode="overwrite", **options)


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a random attempt ID to avoid committing stale task output.

    Hadoop's committer commits every completed task it finds under the job's attempt ID. The ID
    defaults to 0, so retrying a killed job would otherwise commit the rows of both jobs.
    """
    attempt_id = 1 + secrets.randbelow(2**31 - 1)
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def write_csv(
    rows: DataFrame, output_dir: str, separator: str = ",", **options: str
) -> None:
    """Overwrite a directory with UTF-8 CSV files that have headers."""
    overwrite_output(rows, output_dir, "csv", sep=separator, **CSV_OPTIONS, **options)


def read_csv(
    spark: SparkSession, input_dir: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read files written by ``write_csv``. A header that doesn't match the schema is an error."""
    return spark.read.options(**CSV_OPTIONS).csv(
        input_dir, schema, sep=separator, enforceSchema=False
    )


def write_tsv(rows: DataFrame, output_dir: str) -> None:
    """Overwrite a directory with TSV files, preserving sort order across files."""
    write_csv(rows, output_dir, separator="\t")


def read_tsv(spark: SparkSession, input_dir: str, schema: StructType) -> DataFrame:
    return read_csv(spark, input_dir, schema, separator="\t")


def write_json_lines(rows: DataFrame, output_dir: str, **options: str) -> None:
    """Overwrite a directory with JSON Lines files. Suitable for feeds of any size."""
    overwrite_output(
        _nullify_non_finite(rows), output_dir, "json", **_JSON_OPTIONS, **options
    )


def read_json_lines(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    return spark.read.json(input_dir, schema, mode="FAILFAST")


def write_json_array(rows: DataFrame, path: str) -> None:
    """Overwrite a file with a JSON array of the rows in order, for feeds with few rows per day.

    Spark serializes the records in parallel to a staging directory. The existing file is kept
    until all part files are written and ready to be concatenated.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "feed")
    json_record = to_json(struct(*rows.columns), _JSON_OPTIONS)
    lines_df = _nullify_non_finite(rows).select(concat(lit(","), json_record))
    lines_df.write.text(staging_dir, compression="none")
    part_files = [
        f"{staging_dir}/{name}" for name in filesystem.list_names(spark, staging_dir)
    ]
    filesystem.concatenate(spark, part_files, path, head=b"[", tail=b"]\n")


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("double", "float")]
    return rows.withColumns({name: finite(f"`{name}`") for name in float_cols})
