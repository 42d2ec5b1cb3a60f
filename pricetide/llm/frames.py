"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from pricetide.runtime.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

MAX_ID = (1 << 63) - 1


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_and_materialize(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, write its result to scratch space and clean up intermediate data.

    Every step materializes its output, so its shuffle files are not needed for recovery. Spark is
    configured to delete them when the step ends instead of waiting for garbage collection.
    """
    path = new_scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            result = job()
            result.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result.schema).parquet(path)


def pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a struct ``others`` of all columns except ``text``.

    Nesting the columns avoids name collisions in later steps.
    """
    names = _positional_column_names(docs)
    packed_columns = [name for name in names if name != "text"]
    return docs.toDF(*names).select(
        "doc_id", "text", struct(*packed_columns).alias("others")
    )


def unpack_extra_columns(packed: DataFrame, like: DataFrame) -> DataFrame:
    """Reverse ``pack_extra_columns(like)``, keeping the current value of ``text``."""
    columns = [
        name if name == "text" else f"others.{name}"
        for name in _positional_column_names(like)
    ]
    return packed.select(*columns).toDF(*like.columns)


def _positional_column_names(docs: DataFrame) -> list[str]:
    return [
        name if name in ("doc_id", "text") else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
