"""Scratch space on the cluster's shared storage, so that results survive executor loss.

Each application creates a uniquely named folder under ``spark.checkpoint.dir`` and
deletes only that folder on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pricetide.runtime import filesystem

_APPLICATION_FOLDER = f"pricetide-{uuid4().hex}"
_prepared_folders: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream reads column pruning, predicate pushdown and
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block so that actions reuse its data and partitioning.

    Rows are cached on executor disks. Lineage is preserved, so lost partitions are recomputed.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running jobs."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    folder = f"{shared_folder(spark).rstrip('/')}/{_APPLICATION_FOLDER}"
    if folder not in _prepared_folders:
        fs, hadoop_path = filesystem.get_filesystem_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _prepared_folders.add(folder)
    return folder
