"""Append-only logs for tracking job progress and storing rows by batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.runtime import filesystem
from pricetide.runtime.session import empty_dataframe
from pricetide.sources.formats import configure_append, overwrite_output


@dataclass(frozen=True)
class _AppendLog:
    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )


class ProgressLog(_AppendLog):
    """A log with one row per completed day, file or run, used to resume interrupted jobs."""

    def record(self, entries_df: DataFrame) -> None:
        """Append a small set of entries as a single file, so they become visible atomically."""
        configure_append(entries_df.to(self.schema).repartition(1).write).parquet(
            self.path
        )

    def next_number(self, column: str) -> int:
        """Return the column's maximum value plus one, or 1 if the log is empty."""
        if not filesystem.exists(self.spark, self.path):
            return 1
        return (self.read().agg(F.max(column)).first()[0] or 0) + 1


class BatchLog(_AppendLog):
    """A log partitioned by batch ID, for batches of any size."""

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Reprocessing a batch overwrites its previous rows."""
        overwrite_output(df.to(self.schema), self._folder(batch_id), "parquet")

    def extend(self, df: DataFrame, batch_id: int) -> None:
        """Append rows to a batch."""
        configure_append(df.to(self.schema).write).parquet(self._folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        return _AppendLog(self.spark, self._folder(batch_id), self.schema).read()

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
