"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# These only affect speed and memory: jobs give the same results on a session without them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 32 << 20
_split_lock = Lock()
_split_users: dict[SparkSession, tuple[int, str]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("pricetide")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that small ones don't leave the cluster idle.

    Returns their results in order. If an action fails, its error is raised after all have finished.
    """
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each task can sort its split in memory.

    Quotes expand to about fifteen times their Parquet size. The override is reference counted, so
    blocks may overlap across threads: the last one to exit restores the original setting.
    """
    with _split_lock:
        ref_count, original_size = _split_users.get(
            spark, (0, spark.conf.get(_SPLIT_SETTING))
        )
        spark.conf.set(
            _SPLIT_SETTING, min(_parse_byte_size(original_size), _SMALL_SPLIT_BYTES)
        )
        _split_users[spark] = ref_count + 1, original_size
    try:
        yield
    finally:
        with _split_lock:
            ref_count, original_size = _split_users.pop(spark)
            if ref_count > 1:
                _split_users[spark] = ref_count - 1, original_size
            else:
                spark.conf.set(_SPLIT_SETTING, original_size)


class RowCounter:
    """Counts rows with an ``Observation`` during the first action on ``self.rows``.

    Apply it after the last shuffle, or rows from retried tasks may be counted twice.
    """

    def __init__(self, df: DataFrame):
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    def count(self) -> int:
        """Return the row count, defaulting to 0 as Spark omits metrics for known-empty input."""
        return self._observation.get.get("rows", 0)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
