"""Read and write directories of delivered files, preserving their file names.

A delivered file is usually a plain file. A file too large for a single task to write is stored as
a ``file_name=NAME`` directory of Spark part files, ordered by name. The same layout is used for
names that Spark would treat as hidden or couldn't use as a path. Readers accept both layouts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from pricetide.operators.skew import join_lookup
from pricetide.runtime import filesystem
from pricetide.schemas import LONG, TEXT, build_schema

_FILE_PARTITION_PREFIX = "file_name="
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")
_STAGING_DIR = "_staging"
_SAFE_FILE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

# Sort key that preserves row order within a file, regardless of how Spark splits it. Positions
# are comparable within a single scan, but not across scans.
ROW_POSITION_EXPR = """struct(
    _metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row_id)"""
POSITION_SCHEMA = build_schema(file_path=TEXT, file_block_start=LONG, row_id=LONG)


def write_named_files(
    df: DataFrame, sort_col: str, output_dir: str, file_format: str, **options: str
) -> None:
    """Write each row to the file named by its ``file_name`` column, in a new directory.

    Each file is sorted by ``sort_col``, which is dropped from the output.
    """
    spark = df.sparkSession
    sorted_df = df.repartitionByRange("file_name", sort_col).sortWithinPartitions(
        "file_name", sort_col
    )
    staging_dir = f"{output_dir}/{_STAGING_DIR}"
    sorted_df.drop(sort_col).write.partitionBy("file_name").save(
        staging_dir, file_format, **options
    )

    moves = {}
    for partition_dir, part_files in filesystem.list_subfolders(
        spark, staging_dir
    ).items():
        name = partition_dir.removeprefix(_FILE_PARTITION_PREFIX)
        if len(part_files) == 1 and _SAFE_FILE_NAME.fullmatch(name):
            moves[f"{_STAGING_DIR}/{partition_dir}/{part_files[0]}"] = name
        else:
            moves[f"{_STAGING_DIR}/{partition_dir}"] = partition_dir
    filesystem.move_within(spark, output_dir, moves)


@dataclass(frozen=True)
class FileSet:
    """The non-empty files in a directory, or a subset of them.

    Files are named by relative path, so the same base name in two subdirectories doesn't collide.
    """

    spark: SparkSession
    folder: str
    names_by_path: Mapping[str, str]
    found_paths: frozenset[str]

    @classmethod
    def find(cls, spark: SparkSession, input_dir: str) -> FileSet:
        """List a directory recursively without opening any of its files."""
        files_df = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
        paths = [
            row.file_path for row in files_df.select("_metadata.file_path").collect()
        ]
        root = filesystem.absolute_path(spark, input_dir)
        names_by_path = {path: _relative_file_name(path, root) for path in paths}
        return cls(spark, input_dir, names_by_path, frozenset(paths))

    @property
    def names(self) -> list[str]:
        return sorted(set(self.names_by_path.values()))

    def named(self, names: Iterable[str]) -> FileSet:
        selected_names = set(names)
        return self.at(
            path for path, name in self.names_by_path.items() if name in selected_names
        )

    def at(self, paths: Iterable[str]) -> FileSet:
        return replace(
            self, names_by_path={path: self.names_by_path[path] for path in paths}
        )

    def catalogue(self) -> DataFrame:
        """Return the ``path`` and ``file_name`` of each selected file or part file."""
        columns = [list(self.names_by_path), list(self.names_by_path.values())]
        schema = pa.schema({"path": pa.string(), "file_name": pa.string()})
        return self.spark.createDataFrame(pa.table(columns, schema=schema))

    def first_lines(self, skip_blank: bool = False) -> dict[str, bytes]:
        """Return each file's first line, keyed by path, without reading the rest of the file."""
        paths = [unquote(path) for path in self.names_by_path]
        return dict(
            zip(
                self.names_by_path,
                filesystem.first_lines(self.spark, paths, skip_blank),
            )
        )

    def scan(self, file_format: str, schema: str, **options: str) -> DataFrame:
        """Read the selected files, adding ``file_name``, ``path`` and ``position`` columns.

        No other file is opened.
        """
        reader = self.spark.read.format(file_format).schema(schema).options(**options)
        df = self._load(reader)
        with_metadata_df = df.selectExpr(
            "*", "_metadata.file_path AS path", f"{ROW_POSITION_EXPR} AS position"
        )
        if all(
            path.rpartition("/")[2] == name for path, name in self.names_by_path.items()
        ):
            return with_metadata_df.withColumn("file_name", col("_metadata.file_name"))
        return join_lookup(with_metadata_df, self.catalogue(), ["path"])

    def _load(self, reader: DataFrameReader) -> DataFrame:
        """Load the selected files by explicit path or by filtering a directory scan.

        Spark resolves explicit paths one by one, so listing is cheaper if most files are selected.
        """
        excluded_paths = self.found_paths - self.names_by_path.keys()
        if len(excluded_paths) >= len(self.names_by_path):
            paths = [
                _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(path))
                for path in self.names_by_path
            ]
            return reader.load(paths)
        df = reader.load(self.folder, recursiveFileLookup=True)
        return df.filter(~col("_metadata.file_path").isin(sorted(excluded_paths)))


def _relative_file_name(uri: str, root: str) -> str:
    name = unquote(urlsplit(uri).path).removeprefix(f"{root.rstrip('/')}/")
    if name.startswith(_FILE_PARTITION_PREFIX) and "/" in name:
        return unquote(name.removeprefix(_FILE_PARTITION_PREFIX).partition("/")[0])
    return name
